"""Surrogates for personal data that is made up for the tests."""

from __future__ import annotations

import re

import pytest

from sitepulse.llm.surrogates import (
    FIRST_NAMES, Surrogates, account_check, entities_in, luhn, replace_personal_data, surrogate_collisions,
)


@pytest.fixture(scope="module")
def surrogates():
    return Surrogates(b"test key")


@pytest.mark.parametrize("entity", [
    "jane.doe+x@mail.example.com", "+1 (212) 555-0147", "(212) 555-0147", "212-555-0147", "10.20.30.40", "123-45-6789",
    "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "DE89 3704 0044 0532 0130 00"])
def test_form_is_kept_and_value_is_gone(surrogates, entity):
    new, found = surrogates.replace(f"see {entity}, or so")
    assert len(found) == 1 and entity not in new and found[0][1] == entity
    if found[0][0] != "ip":
        assert re.sub(r"\d", "0", found[0][2])[:1] == re.sub(r"\d", "0", entity)[:1] or found[0][0] == "email"
        assert len(found[0][2]) == len(entity)
        assert re.sub(r"\w", "x", found[0][2]) == re.sub(r"\w", "x", entity)
    assert surrogates.replace(f"see {entity}, or so")[0] == new, "the same entity gets the same surrogate"


def test_cards_stay_valid(surrogates):
    assert luhn("4111111111111111") == 0
    assert luhn(re.sub(r"\D", "", surrogates.replace("4111 1111 1111 1111")[0])) == 0


def test_names_match_gender_and_script(surrogates):
    text = "Anna Miller met Mr. Miller, Dr. John Smith and г-н Иван Петров."
    new, found = surrogates.replace(text)
    anna, miller, john, ivan = (surrogate for *_, surrogate in found)
    assert anna.split()[0] in FIRST_NAMES["latin", "f"] and anna.split()[1] == miller
    assert john.split()[0] in FIRST_NAMES["latin", "m"] and ivan.split()[0] in FIRST_NAMES["cyrillic", "m"]
    assert re.fullmatch(r"[А-Я][а-я]+ [А-Я][а-я]+", ivan)
    assert not {"Anna", "Miller", "John", "Smith", "Иван", "Петров"} & set(re.findall(r"\w+", new))


@pytest.mark.parametrize("text, gone", [
    ("Yesterday Emily Johnson came. Johnson left, and so did Emily.", "Emily Johnson"),
    ("John Smith came. Later Smith left.", "John Smith"), ("We met Zorblat Quendry, 41, there.", "Zorblat Quendry"),
    ("Then Zorblat Quendry said no.", "Zorblat Quendry"), ("My name is Zorblat. Ask Zorblat!", "Zorblat")])
def test_people_are_found_and_stay_the_same(surrogates, text, gone):
    """The people are made up."""
    new, found = surrogates.replace(text)
    assert not set(gone.split()) & set(re.findall(r"\w+", new))
    for word in gone.split():
        assert new.count(surrogates.name(word)) == text.count(word)
    for other in ("The New York office and the Red Sea.", "Dear Sir or Madam, hello."):
        assert surrogates.replace(other) == (other, [])


def test_no_other_name_gets_a_listed_first_name(surrogates):
    """Names of two to four letters, so many that some would meet a listed name."""
    names = [a + b + c + d for a in "BCDKLMNPRST" for b in "aeiou" for c in "bcdklmnprst" for d in "aeiou"] + ["John", "JOHN"]
    made = [surrogates.name(name).lower() for name in dict.fromkeys(names)]
    assert len(set(made)) == len({name.lower() for name in names})


def test_taken_surrogates_move_on(surrogates):
    mark = surrogates.mark("email", "a@b.org")
    assert Surrogates(b"test key", {mark: 1}).made["email", "a@b.org"] != surrogates.made["email", "a@b.org"]


def test_different_entities_never_meet(surrogates):
    assert len({surrogates.exchanged(f"{number:05d}", "card") for number in range(100_000)}) == 100_000
    assert len({surrogates.address(number) for number in range(70_000)}) == 70_000


def test_tables(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "nothing here: 12, v1.2.3, 3.14", "x"), (4, "a@b.org and c@b.org", None),
            (4, "a@b.org and c@b.org", None), (5, "word " * 100_000 + "a@b.org", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, replaced string")
    found = sorted(map(tuple, replace_personal_data(docs, b"k").collect()))
    assert found[0] == (1, None, 0) and found[1] == (2, "", 0) and found[2] == (3, rows[2][1], 0)
    assert found[3] == found[4] and found[3][2] == 2 and "a@b.org" not in found[3][1]
    assert found[5][1].split()[-1] == found[3][1].split()[0]
    assert surrogate_collisions(docs, b"k").count() == 0
    assert replace_personal_data(docs.where("false"), b"k").count() == 0
    assert replace_personal_data(docs, b"other").where("doc_id = 4").first().text != found[3][1]


@pytest.mark.parametrize("spaced, dense", [
    ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"), ("+44 20 7946 0958", "+442079460958"),
    ("GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819"), ("4111 1111 1111 1111", "4111-1111-1111-1111")])
def test_grouping_of_digits_makes_no_difference(surrogates, spaced, dense):
    """Numbers from public examples."""
    one, other = (surrogates.replace(f"see {number}.")[0] for number in (spaced, dense))
    assert one != f"see {spaced}." and re.sub(r"\W", "", one) == re.sub(r"\W", "", other)
    assert len(one) == len(f"see {spaced}.") and len(other) == len(f"see {dense}.")


def test_account_numbers_stay_valid(surrogates):
    assert account_check("DE", "370400440532013000") == 89 and account_check("GB", "NWBK60161331926819") == 29
    new = re.sub(r"\s", "", surrogates.replace("GB29 NWBK 6016 1331 9268 19")[0])
    assert new != "GB29NWBK60161331926819" and account_check(new[:2], new[4:]) == int(new[2:4])
    wrong = re.sub(r"\s", "", surrogates.replace("GB30 NWBK 6016 1331 9268 19")[0])
    assert account_check(wrong[:2], wrong[4:]) != int(wrong[2:4])


def test_words_that_are_names_elsewhere(surrogates):
    """The person is made up."""
    new, _ = surrogates.replace("Mr. May came in May 2020, on 3 May and last May. Then May left.")
    assert new.count("May") == 3 and new.endswith(f"Then {surrogates.name('May')} left.")
    for text in ("We sailed to San Juan Island.", "It is on Martin Luther Street.", "The Santa Maria Novella."):
        assert surrogates.replace(text) == (text, [])


@pytest.mark.parametrize("text, names", [
    ("我叫王小明。王小明住在这里。", ["王小明"]), ("昨天李娜女士来了，后来李娜走了。", ["李娜"]), ("他见到了张教授。", ["张"]),
    ("التقيت السيد أحمد المصري أمس", ["أحمد", "المصري"]), ("اسمها فاطمة بنت خالد", ["فاطمة", "خالد"])])
def test_names_without_capital_letters(surrogates, text, names):
    """The people are made up."""
    new, found = surrogates.replace(text)
    assert found and not any(name in new for name in names) and len(new.split()) == len(text.split())
    assert surrogates.replace(text)[0] == new


@pytest.mark.parametrize("text, entities", [
    ("Mr. Smith.x@mail.example.com", [("titled", "Smith"), ("email", ".x@mail.example.com")]),
    ("212-555-0147@b.org or 10.0.0.1.x@b.org", [("email", "212-555-0147@b.org"), ("email", "10.0.0.1.x@b.org")]),
    ("a@b@c.org, (10.0.0.1)", [("email", "b@c.org"), ("ip", "10.0.0.1")]), ("x212-555-0147, tel.212-555-0147", []),
    ("王先生@b.org", [("email", "王先生@b.org")]), ("abc王先生", [("family", "王")]),
    ("-Emily Johnson, _Emily Johnson", [("named", "Emily Johnson")]), ("", [])])
def test_where_entities_begin(text, entities):
    """The people, addresses and numbers are made up."""
    assert [(match.lastgroup, match[match.lastgroup]) for match in entities_in(text)] == entities


def test_long_runs_of_letters(surrogates):
    """Encoded files in a text are such runs; the address is made up."""
    run = "x" * 1_000_000
    new, found = surrogates.replace(f"{run} a@b.org")
    assert new.startswith(f"{run} ") and [entity for _, entity, _ in found] == ["a@b.org"]
