"""Reading JSON row images. The malformed ones are made up for the tests."""

import random

from tests.support.awkward import INVALID_IMAGES
from tests.support.builders import column, create_df
from wakeline.functions.images import with_customer, with_image, with_image_fields


def texts(spark, values):
    return create_df(spark, "text string", [(value,) for value in values])


def fields(spark, *values):
    parsed = column(with_image_fields(texts(spark, values), "fields", "text"), "fields")
    return [None if entries is None else dict(entries) for entries in parsed]


def test_image_must_be_a_single_valid_json_object(spark):
    invalid = [
        None,
        *INVALID_IMAGES,
        '{"id":"a",}',
        '{"id":NaN}',
        '{"a":01.5}',
        '{"a":1.5.0}',
        '{"a":1},"b":2',
        "{1.5:1}",
    ]
    invalid.append('{"id":"unclosed\t,"status":"x"}')
    assert column(with_image(texts(spark, invalid), "image", "text"), "image") == [
        None
    ] * len(invalid)
    assert fields(spark, *invalid) == [None] * len(invalid)


def test_fields_with_mismatched_types_are_null(spark):
    images = [
        "{}",
        '{"id":7,"credit_limit":"7"}',
        '{"id":"7","credit_limit":7}',
        '{"credit_limit":1.0E7,"id":["7"]}',
    ]
    parsed = column(
        with_image(texts(spark, images), "image", "text", ["id", "credit_limit"]),
        "image",
    )
    assert [tuple(image.values()) for image in parsed] == [
        (None, None),
        (None, None),
        ("7", 7.0),
        (None, 1e7),
    ]


def test_customer_id_prefers_after_image(spark):
    pairs = [
        ('{"id":"a"}', '{"id":"b"}'),
        ('{"id":"a"}', "{}"),
        ('{"id":"a"}', None),
        (None, '{"id":""}'),
        ("{}", "x"),
    ]
    changes_df = with_customer(
        create_df(spark, "before_json string, after_json string", pairs)
    )
    assert column(changes_df, "customer_id") == ["b", "a", "a", "", None]


def test_fields_preserve_number_formatting_and_unescape_strings(spark):
    image = r'{"a":1.50, "b" : -1e3 ,"c":"\":2.50,é","d":true,"e":null,"f":10,"g":[1.5,{"x":2.5}],"h":0.10}'
    expected = {
        "a": "1.50",
        "b": "-1e3",
        "c": '":2.50,é',
        "d": "true",
        "e": None,
        "f": "10",
        "h": "0.10",
    }
    assert fields(spark, image) == [{**expected, "g": '[1.5,{"x":2.5}]'}]


def test_numeric_literals_are_preserved_verbatim(spark):
    rng = random.Random(9)
    integers = [
        str(rng.randrange(10**digits)) for digits in range(12) for _ in range(20)
    ]
    suffixes = [
        "",
        ".0",
        ".00",
        ".5",
        ".50",
        ".001",
        ".002",
        ".0001",
        ".35",
        ".123456789012345678",
        "e2",
        ".0E7",
    ]
    numbers = [
        f"{sign}{integer}{suffix}"
        for sign in ("", "-")
        for integer in integers
        for suffix in suffixes
    ]
    assert [
        image["n"]
        for image in fields(spark, *(f'{{"n":{number}}}' for number in numbers))
    ] == numbers


def test_duplicate_keys_keep_last_value(spark):
    assert fields(spark, '{"id":"a","x":1,"id":"b"}') == [{"x": "1", "id": "b"}]


def test_long_strings_are_not_truncated(spark):
    notes = 'ab\\"' * 200_000
    assert fields(spark, f'{{"notes":"{notes}","limit":1.50}}') == [
        {"notes": 'ab"' * 200_000, "limit": "1.50"}
    ]
