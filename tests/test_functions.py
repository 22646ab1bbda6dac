from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from kinfold.functions.json import (
    parse_strict_object,
    get_string_or_integer_field,
    unquote,
)
from kinfold.functions.keys import key_sum, parse_digits
from kinfold.functions.messages import parse_messages
from kinfold.functions.names import to_folder_name, quote_literal
from kinfold.functions.rows import conform_to_schema, row_hash
from tests.support import collect_multiset


def evaluate(frame, column_fn, texts):
    df = frame("text string", *zip(texts))
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_digits_accepts_only_1_to_18_ascii_digits(frame):
    expected = {"007": 7, "9" * 18: int("9" * 18)}
    expected |= dict.fromkeys(["9" * 19, "", " 7", "7\n", "-7", "+7", "7.0", "٧", None])
    assert evaluate(frame, parse_digits, expected) == expected


def test_parse_strict_object_accepts_only_a_single_valid_json_object(frame):
    # These inputs are intentionally invalid.
    invalid_inputs = [
        None,
        "",
        "[{}]",
        '"x"',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1} x',
        "{}{}",
        '{},"x"',
        "{}]",
    ]
    invalid_inputs += ['{"a": NaN}', '{"a": 01}', "{a: 1}", '{"a": "x\ty"}', '{"a": ']
    expected = {"{}": True, ' \n{"a": [1, {"b": null}]}\t': True} | dict.fromkeys(
        invalid_inputs, False
    )
    assert (
        evaluate(frame, lambda text: parse_strict_object(text).isNotNull(), expected)
        == expected
    )


def test_extracts_only_string_and_integer_fields(frame):
    values = {'"x"': "x", '"1.0"': "1.0", "-12": "-12", "1" * 45: "1" * 45}
    values |= dict.fromkeys(["181.0", "1e2", "true", "null", "[1]", "{}"])
    expected = {f'{{"v": {literal}}}': value for literal, value in values.items()}
    assert (
        evaluate(
            frame,
            lambda t: get_string_or_integer_field(parse_strict_object(t), t, "$.v"),
            expected,
        )
        == expected
    )


def test_unquote_unescapes_only_quoted_strings(frame):
    expected = {
        "'a''b'": "a'b",
        "a''b": "a''b",
        "''": "",
        "'": "'",
        "'a": "'a",
        "'a\nb'": "a\nb",
    }
    assert evaluate(frame, unquote, expected) == expected


def test_folder_names_are_safe_and_distinct(frame):
    names = evaluate(
        frame, to_folder_name, ["web", "Web", "web ", "", "../x", "ö" * 500, None]
    )
    assert names.pop("web") == "web" and names.pop(None) is None
    assert len(set(names.values())) == 5
    assert all(
        name.replace("-", "").isalnum() and len(name) < 100 for name in names.values()
    )


def test_quote_literal_escapes_special_characters(frame):
    texts = ["it's", "back\\slash", "${spark.app.name}", "') OR ('1'='1", "%20"]
    df = frame("text string", *zip([*texts, "other", None]))
    assert collect_multiset(
        df.filter(f"text IN ({', '.join(map(quote_literal, texts))})")
    ) == Counter(zip(texts))


def test_key_sum_does_not_overflow(frame):
    keys_df = frame("key bigint", (2**63 - 1,), (2**63 - 1,), (None,))
    assert keys_df.agg(key_sum(F.col("key"))).first()[0] == Decimal(2**64 - 2)


def test_row_hash_distinguishes_null_positions_and_ignores_map_order(frame):
    df = frame(
        "a int, b int, items array<int>, pairs map<string, int>",
        (1, None, None, [("x", 1), ("y", 2)]),
        (1, None, None, [("y", 2), ("x", 1)]),
        (None, 1, None, [("x", 1), ("y", 2)]),
        (1, None, [], [("x", 1), ("y", 2)]),
        (1, None, [None], [("x", 1), ("y", 2)]),
        (1, None, None, [("x", 2), ("y", 1)]),
    )
    hashes = [row[0] for row in df.select(row_hash(df.schema)).collect()]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 5


def test_conform_to_schema_matches_columns_by_name(frame):
    target_schema = frame("`a.b` int, c string, d date").schema
    assert conform_to_schema(
        frame("C string, x int, `a.b` int", ("c", 0, 1)), target_schema
    ).collect() == [(1, "c", None)]


def test_parse_messages_requires_full_match(frame):
    unparsed = (None, None, None, None, None)
    expected = {
        "started master=customers": ("started", "customers", None, None, None),
        "no path from=a to=b_c": ("no_path", "a", "b_c", None, None),
        "copied table=t rows=007 ms=12": ("copied", None, "t", 7, 12),
        "removed table=t rows=3": ("removed", None, "t", 3, None),
        "failed code=1 two\nlines": ("failed", None, None, None, None),
        "finished": ("finished", None, None, None, None),
    } | dict.fromkeys(
        ["finished\n", "failed code=1", "removed table=t rows=1234567890", None],
        unparsed,
    )
    messages_df = frame("logmessage string, text string", *zip(expected, expected))
    assert {
        row[0]: row[1:] for row in parse_messages(messages_df).collect()
    } == expected
