import re
from collections import Counter

from kinfold.llm.line_rules import COUNT_COLUMNS, clean_documents, evaluate_documents
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset

SCHEMA = f"{DOC_SCHEMA}, source string"
FOOTER = generate_text("footer", 20)
ROWS = [
    *(
        (
            n,
            f"{generate_text(n, 80)}\n\n{FOOTER.upper() if n % 2 else FOOTER}  {n}",
            "a",
        )
        for n in range(7)
    ),
    (7, f"{generate_text(7, 45)}\n{FOOTER} 7", "a"),
    (8, f"{FOOTER} 8\n{generate_text('other', 20)}\n{generate_text(8, 15)}", "a"),
    *(
        (n, f"{generate_text(n, 80)}\n{generate_text('other', 20)}", "a")
        for n in range(10, 16)
    ),
    (20, f"{generate_text(20, 80)}\n{FOOTER} 0", "b"),
    (21, f"{generate_text(21, 80)}\n{FOOTER} 0", None),
    *((n, generate_text("copied", 80), "a") for n in range(30, 50)),
]


def brute_force_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_counts_match_brute_force(frame):
    half_repeated = "a b c d e " * 5 + " ".join(map(str, range(25)))
    texts = [
        "a a a a",
        "a b c\na b c\r\n\n \n \na b c",
        "<#> & é|",
        "x y z",
        "x y z",
        half_repeated,
        f"e {half_repeated}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = frame(SCHEMA, *((*row, None) for row in rows)).selectExpr(
        "*", "0 AS n_words", "0 AS host", "0 AS kept"
    )
    actual = collect_multiset(
        evaluate_documents(docs).select("doc_id", *COUNT_COLUMNS, "base_failed")
    )
    assert actual == Counter(
        (doc_id, *brute_force_counts(text or "")) for doc_id, text in rows
    )


def test_line_frequency_counts_distinct_texts_per_host(frame):
    results = {
        row.doc_id: (row.kept, row.removed_lines)
        for row in evaluate_documents(frame(SCHEMA, *ROWS)).collect()
    }
    assert [results[n] for n in (0, 1, 7, 8)] == [
        (True, [2]),
        (True, [2]),
        (True, [1]),
        (False, [0, 1]),
    ]
    assert [results[n] for n in (20, 21, 30)] == [(True, [])] * 3


def test_cleaning_removes_boilerplate_lines_and_rejected_rows(frame):
    docs = frame(
        SCHEMA, *ROWS, ROWS[0], (None, *ROWS[1][1:]), (60, None, "a")
    ).selectExpr("*", "'mine' AS kept")
    expected = [(n, generate_text(n, 80) + "\n", "a") for n in (0, *range(7))] + [
        (None, generate_text(1, 80) + "\n", "a")
    ]
    expected += [
        (7, generate_text(7, 45), "a"),
        *((n, generate_text(n, 80), "a") for n in range(10, 16)),
        *ROWS[15:],
    ]
    assert collect_multiset(clean_documents(docs)) == Counter(
        (*row, "mine") for row in expected
    )


def test_template_detection_is_independent_of_host_size(spark, frame):
    rows = [
        (n, f"{generate_text('template', 60)}\n{generate_text(n, 30)}", host)
        for n in range(100)
        for host in ("small", "large")
    ]
    filler_docs = spark.range(100, 30_000).selectExpr(
        "id", "translate(string(id), '0123456789', 'abcdefghij')", "'large'"
    )
    results = evaluate_documents(frame(SCHEMA, *rows).union(filler_docs)).filter(
        "doc_id < 100"
    )
    assert collect_multiset(results.select("kept", "n_removed_words")) == {
        (False, 60): 200
    }


def test_removes_host_footer_but_preserves_body_of_near_duplicates(frame):
    body = "\n".join(generate_text(f"part {n}", 40) for n in range(5))
    near_duplicates = [
        (n, f"{body} {generate_text(n, 2)}\n{FOOTER} 0", "a") for n in range(100, 120)
    ]
    results = evaluate_documents(frame(SCHEMA, *ROWS, *near_duplicates)).filter(
        "doc_id >= 100"
    )
    assert [(row.kept, row.removed_lines) for row in results.collect()] == [
        (True, [5])
    ] * 20


def test_empty_input_produces_no_results(frame):
    assert evaluate_documents(frame(SCHEMA)).collect() == []
