"""Column expressions shared by the jobs: JSON decoding, numeric coercion, time parsing, encoding."""
