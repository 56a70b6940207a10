"""DataFrame -> DataFrame operators. Each works on a batch DataFrame and, where noted, on a
streaming one; none collects data to the driver."""
