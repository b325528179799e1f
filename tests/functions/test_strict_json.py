"""Only one well-formed JSON value passes. The broken texts are made up for the tests."""

import pytest
from pyspark.errors import PySparkException

from tests.support.builders import column, create_df
from wakeline.functions.documents import expand_offsets
from wakeline.functions.images import with_image

VALID_JSON = '{"a":{"0":1}}'
INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"x":[{}',
    '],"whole":true} junk',
    "]}} junk",
    ']},"found":{"x":[{}',
    ",{}",
    " junk",
]


def test_injected_suffix_cannot_escape_json_wrapper(spark):
    offsets_df = create_df(
        spark,
        "text string",
        [(VALID_JSON + suffix,) for suffix in ["", *INJECTION_SUFFIXES]],
    )
    assert column(expand_offsets(offsets_df, "text"), "is_valid") == [True] + [
        False
    ] * len(INJECTION_SUFFIXES)
    images_df = create_df(
        spark,
        "text string",
        [('{"id":"7"}' + suffix,) for suffix in ["", *INJECTION_SUFFIXES]],
    )
    assert column(with_image(images_df, "image", "text"), "image.id") == ["7"] + [
        None
    ] * len(INJECTION_SUFFIXES)


@pytest.mark.parametrize("tail", INJECTION_SUFFIXES[:3])
def test_strict_mode_raises_on_injected_suffix(spark, tail):
    with pytest.raises(PySparkException, match="invalid offsets document"):
        expand_offsets(
            create_df(spark, "text string", [(VALID_JSON + tail,)]), "text", strict=True
        ).collect()


def test_duplicate_keys_keep_last_value_but_all_values_must_be_numeric(spark):
    offsets_df = create_df(
        spark, "text string", [('{"a":{"0":5,"0":1}}',), ('{"a":{"0":"x","0":1}}',)]
    )
    assert column(expand_offsets(offsets_df, "text"), "next_offset") == [1, None]
