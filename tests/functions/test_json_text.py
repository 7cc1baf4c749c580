from tallyhouse.functions import json_text
from tests.support import evaluate

# Synthetic inputs that are deliberately not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    '"{}"',
    "[{}]",
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
    "{},1]",
    '{},{"seal":1}]',
    '{"a": ["\\x"]}',
    '{"a": [1}}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": {"b": 01}}',
    '{"a": {"b": 1,}}',
    '{"a": "\t"}',
]


def test_is_object_accepts_only_well_formed_json_objects():
    valid_objects = [
        "{}",
        ' \n{"a": [1, {"b": null}]} ',
        '{"a": 1, "a": 2}',
        '{"seal": ["\\u041f"]}',
    ]
    results = evaluate(json_text.is_object, valid_objects + INVALID_JSON_OBJECTS)
    assert results == {
        **dict.fromkeys(valid_objects, True),
        **dict.fromkeys(INVALID_JSON_OBJECTS, False),
    }


def _extract_member(document):
    return json_text.get_member(
        json_text.parse_object(json_text.tag_scalars(document)), "a"
    )


def test_number_text_preserves_original_literal():
    cases = {
        '{"a": 1.50}': "1.50",
        '{"a": -1E+2}': "-1E+2",
        '{"a": "1"}': None,
        '{"a": [1]}': None,
        "{}": None,
    }
    assert (
        evaluate(
            lambda document: json_text.number_text(_extract_member(document)), cases
        )
        == cases
    )


def test_string_value_decodes_strings_and_returns_null_for_other_types():
    cases = {
        r'{"a": "x \"1\": \\"}': 'x "1": \\',
        '{"a": ""}': "",
        '{"a": "{}"}': "{}",
        '{"a": {}}': None,
    }
    assert (
        evaluate(
            lambda document: json_text.string_value(_extract_member(document)), cases
        )
        == cases
    )


def test_duplicate_keys_keep_last_value():
    document = r'{"b": 1, "a": 9, "\u0061": 2, "b": null}'
    members = evaluate(
        lambda text: json_text.members(
            json_text.parse_object(json_text.tag_scalars(text))
        ),
        [document],
    )
    assert [(member.key, member.value) for member in members[document]] == [
        ("a", "2:"),
        ("b", None),
    ]


def test_long_strings_are_not_truncated():
    document = '{"a": "' + 'x\\"' * 200_000 + '"}'
    assert (
        evaluate(
            lambda text: json_text.string_value(_extract_member(text)), [document]
        )[document]
        == 'x"' * 200_000
    )
