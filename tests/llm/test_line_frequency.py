from collections import Counter

from tests.llm.corpus import WORD, documents, odd_rows, prose
from tripwise.llm.line_frequency import LineLimits, clean_documents, judge_documents


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_measures_agree_with_plain_counting(spark):
    twice = prose(5, 50)
    rows = [*odd_rows(), (1, twice + "\n" + twice, "a"), (2, twice + prose(6, 200) + twice[:60], "a"),
            (3, "a b\na b\n \n \n#1 <b> & %", "a"), (4, " ".join("abcdefgh") + " " + " ".join("abcdefgh"), "b")]
    got = judge_documents(spark, documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *measures(t)) for i, t, _ in rows), key=repr)


def test_shared_lines_go_and_copies_stay(spark):
    menu = "Start | Über uns | Kontakt 2024"
    own = [(i, menu.replace("2024", str(i)) + "\n" + prose(i, 60), "host") for i in range(100, 130)]
    depleted = [(200, "\n".join([menu] * 5) + "\nnur dies hier bleibt noch übrig", "host")]
    copies = [(i, prose(1, 80), "host") for i in range(300, 330)]
    elsewhere = [(400, menu + "\n" + prose(400, 60), "other"), (401, menu + "\n" + prose(401, 60), None)]
    docs = documents(spark, own + depleted + copies + elsewhere)
    limits = LineLimits(min_documents=10, max_repeat_percent=100)
    texts = {r["doc_id"]: r for r in clean_documents(spark, docs, limits).collect()}
    assert set(texts) == {i for i, _, _ in own + copies + elsewhere}
    assert all(texts[i]["text"] == t.split("\n", 1)[1] for i, t, _ in own)
    assert all(texts[i]["n_chars"] == len(texts[i]["text"]) for i, _, _ in own)
    assert all(texts[i]["text"] == t for i, t, _ in copies + elsewhere)


def test_code_keeps_its_common_lines_and_pages_lose_their_menu(spark):
    c_code = "int check_{0}(int x) {{\n  if (x > 0) {{\n    return 0;\n  }}\n  return {0} * x;\n}}"
    python = "import os\n\ndef read_{0}(path):\n    with open(path) as f:\n        return f.read({0})\n"
    code = [(100 * k + i, text.format(i), "host") for k, text in enumerate((c_code, python), 1) for i in range(30)]
    pages = [(i, f"Start | Suche | Kontakt\n{prose(i, 60)}", "host") for i in range(500, 530)]
    limits = LineLimits(min_words=1, max_repeat_percent=100)
    texts = {r["doc_id"]: r["text"] for r in clean_documents(spark, documents(spark, code + pages), limits).collect()}
    assert texts == {i: t for i, t, _ in code} | {i: t.split("\n", 1)[1] for i, t, _ in pages}


def test_documents_that_are_mostly_shared_lines_count_one_by_one(spark):
    """Whatever the shared block's words are, documents with own words are distinct."""
    rows = [(1000 * block + i, " ".join(prose(block, 90).split()) + "\n" + " ".join(prose(1000 * block + i, 10).split()), f"host {block}")
            for block in range(1, 9) for i in range(12)]
    judged = judge_documents(spark, documents(spark, rows), LineLimits(max_repeat_percent=100)).collect()
    assert len(judged) == len(rows)
    assert not any(r["kept"] for r in judged)
    assert {r["removed_words"] for r in judged} == {90}


def test_a_footer_goes_from_large_and_small_hosts_alike(spark):
    footer = "Impressum und Kontakt"
    rows = [(i, prose(i, 30) + ("\n" + footer if i % 1500 < 11 else ""), "large" if i < 1500 else "small") for i in range(1600)]
    judged = judge_documents(spark, documents(spark, rows), LineLimits(max_repeat_percent=100)).collect()
    assert {r["doc_id"] for r in judged if r["removed_words"] == 3} == {*range(11), *range(1500, 1511)}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert judge_documents(spark, docs).count() == 0
    assert clean_documents(spark, docs).schema.names == docs.columns
