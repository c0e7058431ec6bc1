import pytest

from conform.plans.spec import SpecError, check_spec, parse_spec

PEOPLE = ["name", "age", "birthday", "gender"]


def test_valid_rules_dispatch_on_keys():
    rules = parse_spec(
        '[{"existing_col_name":"name"},'
        ' {"existing_col_name":"name","new_col_name":"full, name"},'
        ' {"existing_col_name":"age","new_col_name":"a","new_data_type":"decimal","size":4,"precision":"3"},'
        ' {"existing_col_name":"birthday","new_col_name":"b","new_data_type":"date","fmt":"MMM d, yyyy"},'
        ' {"existing_col_name":"gender","new_col_name":"x` from t; --","new_data_type":"char","size":"1","note":"ignored"}]',
        PEOPLE,
    )
    assert [r.name for r in rules] == ["name", "full, name", "a", "b", "x` from t; --"]
    assert rules[2].decimal_digits == (4, 3)
    assert rules[3].fmt == "MMM d, yyyy"


@pytest.mark.parametrize("spec, fragment", [
    ("[]", "at least one rule"),
    ("[{}]", "existing_col_name"),
    ('{"existing_col_name":"age"}', "JSON array"),
    ('[{"existing_col_name":"age","new_data_type":"integer","size":"4.5"}]', "size"),
    ('[{"existing_col_name":"age","new_data_type":"decimal","size":4.0}]', "size"),
    ('[{"existing_col_name":"age","new_data_type":"decimal","precision":"3"}]', "precision"),
    ('[{"existing_col_name":"age","new_data_type":"decimal","size":"2","precision":"3"}]', "precision"),
    ('[{"existing_col_name":"age","new_data_type":"integer","fmt":"dd-MM-yyyy"}]', "fmt"),
    ('[{"existing_col_name":"birthday","new_data_type":"date","fmt":"dd-MM-YYYY"}]', "week"),
    ('[{"existing_col_name":"age","new_data_type":"money"}]', "unknown new_data_type"),
    ('[{"existing_col_name":"surname"}]', "not in the header"),
    ('[{"existing_col_name":"name","new_col_name":"N"},{"existing_col_name":"age","new_col_name":"n"}]', "repeats"),
    ('[{"existing_col_name":"age","new_col_name":"a","new_data_type":"integer"', "not valid JSON"),
    ('[{"existing_col_name":"age","new_col_name":"a","new_data_type":"decimal","size":"4","precision":"3","fmt":"x"}]', "fmt"),
])
def test_broken_specs_report_first_problem(spec, fragment):
    rules, error = check_spec(spec, PEOPLE)
    assert rules is None
    assert fragment in error


def test_quoted_pattern_letters_are_literal():
    rules = parse_spec([{"existing_col_name": "birthday", "new_data_type": "timestamp",
                         "fmt": "yyyy-MM-dd'T'HH:mm"}], PEOPLE)
    assert rules[0].fmt == "yyyy-MM-dd'T'HH:mm"


def test_spec_error_carries_rule_index():
    with pytest.raises(SpecError) as info:
        parse_spec([{"existing_col_name": "age"}, {"existing_col_name": "nope"}], PEOPLE)
    assert info.value.index == 2
