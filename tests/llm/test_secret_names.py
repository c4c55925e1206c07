"""Credential names inside longer identifiers, and values with symbols."""

import pytest

from sessionlake.llm.secrets import secret_spans

VALUE = "$kX9!vQ2&zL,p7@Rw"  # made up for the test, like all credentials below


@pytest.mark.parametrize("before", [
    "aws_secret_access_key = ", "DB_PASS=", "MYSQL_PWD: ", "secret_key = ", "SECRET_KEY_BASE=", "password: ", "passwd=",
    "token: '", 'client_secret": "', "X-Api-Key: ", "PGPASSWORD=", "Authorization: Bearer ", "pass = "])
def test_hard_values_are_found_after_every_name(before):
    after = before[-1] if before[-1] in "'\"" else ""
    spans = secret_spans(f"see {before}{VALUE}{after} there")
    assert [s[:3] for s in spans] == [("guess", 4 + len(before), 4 + len(before) + len(VALUE))]


def test_a_value_is_reported_once_and_ends_before_the_next_setting():
    assert [s[0] for s in secret_spans("password=xK9mQ2vLp7Tz and token: 'xK9mQ2vLp7Tz'")] == ["assign", "assign"]
    text = "Pwd=xK9$mQ2vLp7!;User Id=someone"
    assert [text[a:b] for _, a, b, _ in secret_spans(text)] == ["xK9$mQ2vLp7!"]


@pytest.mark.parametrize("text", ["pwd: changeme!", "compass: northwesterly", "the pallbearer remembered", "db_pass=${PASSWORD}"])
def test_easy_values_and_other_words_do_not_count(text):
    assert not secret_spans(text)
