"""Tests for strict JSON parsing, typed readers and canonicalization. Corrupt JSON is synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.functions import json_values
from tiffin.functions.canonical_json import canonical_json
from tiffin.operators.json_rows import (
    json_object_schema,
    parse_json,
    extract_typed_fields,
)
from tiffin.sources.records import parse_courier_items
from tiffin.sources.schemas import COURIER_PAGES

READER_CASES = {
    json_values.read_text: {
        '" a\\u00e9 "': " aé ",
        '""': "",
        '"{}"': "{}",
        "12": "12",
        "true": "true",
        **dict.fromkeys(("null", "[]", '["a"]', "{}", '{"a": 1}')),
    },
    json_values.read_integer: {
        "5": 5,
        '"5"': 5,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ("2147483648", "4.5", "5.0", "5e0", '"5.0"', '" 5"', '"+5"', '"05"')
        ),
        **dict.fromkeys(('"5\\n"', '"٥"', "true", "[5]", '""', "null")),
    },
    json_values.read_money: {
        "2.675": Decimal("2.68"),
        '"2.675"': Decimal("2.68"),
        "-2.675": Decimal("-2.68"),
        "2.67499999999999999999": Decimal("2.67"),
        "1.5e2": Decimal(150),
        '"15E-3"': Decimal("0.02"),
        **dict.fromkeys(("1e-30", '"7e-99999999999"', '"0e99999"'), Decimal(0)),
        '"1e99999999999"': None,
        "999999999999.994": Decimal("999999999999.99"),
        **dict.fromkeys(
            ("999999999999.995", "1e400", '"1,5"', '".5"', '"NaN"', '"1 "', "true")
        ),
    },
    json_values.read_time: {
        '"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30),
        '"2024-02-29T23:59:59.000001"': datetime(2024, 2, 29, 23, 59, 59, 1),
        **dict.fromkeys(
            ('"2023-02-29 00:00:00"', '"2024-01-01"', '"2024-01-01 00:00:00Z"')
        ),
        **dict.fromkeys(
            ('"2024-01-01 00:00:00.1234567"', '"2024-01-01 23:59:60"', "1700000000")
        ),
    },
}


@pytest.mark.parametrize("reader", READER_CASES, ids=lambda reader: reader.__name__)
def test_reader_accepts_only_valid_formats(reader):
    cases = READER_CASES[reader]
    documents_df = make_df(
        "written string, text string", [(v, f'{{"value": {v}}}') for v in cases]
    )
    parsed_df = parse_json(
        documents_df, "text", json_object_schema(["value"]), into="raw"
    )
    assert (
        dict(
            collect_sorted_tuples(
                extract_typed_fields(parsed_df, "raw", {"value": reader}),
                "written",
                "value",
            )
        )
        == cases
    )


def test_number_in_text_field_preserves_source_literal():
    id_literals = ["1.50", '"1.5"', "7.0", "7", "1e2", "-0", "1" * 50]
    bodies = [f'[{{"_id" : {literal} , "name": "a"}}]' for literal in id_literals]
    bodies += [r'[{"name": "\"_id\": 2.50}", "\u005Fi\u0064":3.0}]', '[{"_id": 1.}]']
    pages_df = make_df(
        COURIER_PAGES.schema, [(n, "", None, body) for n, body in enumerate(bodies)]
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            parse_courier_items(pages_df), "page_id", "_id", "name"
        )
    ]
    assert actual == [
        *((literal.strip('"'), "a") for literal in id_literals),
        ("3.0", '"_id": 2.50}'),
    ]


def test_parse_json_requires_single_well_formed_value():
    well_formed = ["[1]", " [1]\n", "{}", '"a"']
    malformed = [
        "",
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        "{a: 1}",
    ]
    df = make_df("text string", [(text,) for text in well_formed + malformed])
    parsed_df = parse_json(df, "text", "variant", into="value").where(
        "value IS NOT NULL"
    )
    assert collect_sorted_tuples(parsed_df, "text") == sorted(
        (text,) for text in well_formed
    )


def test_schema_mismatch_in_array_element_does_not_affect_other_elements():
    page_df = make_df("text string", [('[{"a": 1}, 7, null, [], {"A": 2}, {"a": 3}]',)])
    parsed_df = parse_json(
        page_df, "text", f"array<{json_object_schema('a')}>", into="items"
    )
    assert collect_sorted_tuples(
        parsed_df, "transform(items, item -> int(item.a))"
    ) == [([1, *[None] * 4, 3],)]


def canonicalize_texts(texts: list[str]) -> list[str]:
    parsed_df = parse_json(
        make_df("n int, text string", enumerate(texts)), "text", "variant", into="v"
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            parsed_df.select("n", canonical_json("text", "v"))
        )
    ]


def test_only_equal_values_share_a_canonical_form():
    groups = [
        ['{"a":1,"b":"é"}', '{ "b": "\\u00e9", "a": 1.00 }', '{"b":"é","a":0.1e1}'],
        ['{"a":"1","b":"é"}'],
        ["[0]", "[-0]", "[0.00]", "[0e5]"],
        ["[1200]", "[1200.0]", "[12e2]"],
        ["[0.00000001]", "[1e-8]"],
        ["[1,2]"],
        ["[2,1]"],
        [f"[{10**40}]", "[1e40]"],
        [f"[{10**40 + 1}]"],
        ['["\\n\\u001F/😀",1]', '["\\u000a\\u001f\\/\\ud83d\\ude00",1e0]'],
        ['{"～":1,"😀":2}', '{"😀":2,"～":1}'],
    ]
    assert canonicalize_texts([text for group in groups for text in group]) == [
        group[0] for group in groups for _ in group
    ]


def test_canonical_json_round_trips_sorts_keys_and_is_idempotent():
    rng = Random(1)
    words = ["", "a", "A", "я", "😀", "～", '"', "\\", "\t", "e1", "\x7f"]

    def generate_value(depth: int) -> object:
        if depth and rng.random() < 0.7:
            children = {
                key: generate_value(depth - 1)
                for key in rng.sample(words, rng.randrange(5))
            }
            return rng.choice([children, list(children.values())])
        return rng.choice([None, True, -7, 2**70, 0.5, 1e-9, 1.5e300, *words])

    def parse_lossless(text: str, pairs_hook=dict) -> object:
        return json.loads(text, parse_float=Decimal, object_pairs_hook=pairs_hook)

    texts = [json.dumps([generate_value(4)], ensure_ascii=i % 2) for i in range(300)]
    canonical_texts = canonicalize_texts(texts)
    for text, result in zip(texts, canonical_texts, strict=True):
        assert parse_lossless(result, list) == parse_lossless(text, sorted)
    assert canonicalize_texts(canonical_texts) == canonical_texts
