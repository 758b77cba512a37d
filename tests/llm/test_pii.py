import re
from collections import Counter

import pytest

from clicktide.llm.entities import find_mentions, iban_remainder, luhn_checksum
from clicktide.llm.names import GENDERS
from clicktide.llm.pii import assign_surrogates, replace_personal_data
from clicktide.llm.surrogates import generate_surrogate
from clicktide.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

# All names, numbers and addresses here are fake test data.
KEY = b"test key"
PII_SAMPLES = {
    "ann.b+x@mail.example.com": "email",
    "иван@пример.test": "email",
    "+1 (017) 555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "+12025550143": "phone",
    "202-555-0143": "phone",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "192.0.2.15": "ipv4",
    "2001:db8::7:1": "ipv6",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def shape(text):
    return re.sub(
        "[а-я]",
        "я",
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))),
    )


@pytest.mark.parametrize("written", PII_SAMPLES)
def test_structured_pii_is_detected(written):
    for text in (
        written,
        f"é see {written}. Then",
        f"({written})%%%",
        f"{written} 203.0.113.9 5500000000000004",
    ):
        mention = find_mentions(text)[0]
        assert mention.kind == PII_SAMPLES[written] and mention.end == text.index(
            written
        ) + len(written), text


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 of 2024-01-15 costs 1,234,567.89",
        "pi is 3.1415926535897932 and 999.1.1.1 is no address",
        "token = 04dbebab1234567890123456eaf9ac69",
        "Licensed under the Apache License, Version 2.0. Ask Mary. The end",
        "Wall Street fell 20 points, and my name is not on the Road",
    ],
)
def test_non_pii_numbers_and_capitalized_words_are_ignored(text):
    assert find_mentions(text) == []


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *PII_SAMPLES,
        "Mary Jones met Mr. John Baker. Later Mrs Jones told BAKER that Mary knew a baker.",
        "Dr. Jones",
        "Ольга Петрова и Иван Петров",
        "(202) 555-0143 ANN.B+X@MAIL.EXAMPLE.COM",
        f"{generate_text('long', 50_000)} 192.0.2.15",
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts),
                (0, texts[0]),
                (None, texts[2]),
                *make_edge_case_rows(),
            ],
        ),
        "replaced",
    )
    return records(replace_personal_data(docs.selectExpr("*", "text AS original"), KEY))


def get_replaced_text(rows, prefix):
    return next(
        row["text"] for row in rows if (row["original"] or "").startswith(prefix)
    )


def test_surrogates_preserve_format_and_checksums(replaced):
    for original, kind in PII_SAMPLES.items():
        surrogate = get_replaced_text(replaced, original)
        assert surrogate != original and [
            mention.kind for mention in find_mentions(surrogate)
        ] == [kind]
        assert kind == "ipv6" or shape(surrogate) == shape(original)
    assert luhn_checksum(get_replaced_text(replaced, "4111").replace(" ", "")) == 0
    assert iban_remainder(get_replaced_text(replaced, "GB82").replace(" ", "")) == 1


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Later Mrs \2 told (\w+) that \1 knew a baker\."
    female_name, female_surname, male_name, male_surname, upper_surname = re.fullmatch(
        pattern, get_replaced_text(replaced, "Mary")
    ).groups()
    assert (
        GENDERS[female_name.lower()],
        GENDERS[male_name.lower()],
        upper_surname,
    ) == ("female", "male", male_surname.upper())
    assert (
        len(
            {
                female_name,
                female_surname,
                male_name,
                male_surname,
                "Mary",
                "Jones",
                "John",
                "Baker",
            }
        )
        == 8
    )
    assert get_replaced_text(replaced, "Dr.") == f"Dr. {female_surname}"
    female_name, male_name = re.fullmatch(
        "([А-я]+) [А-я]+ова и ([А-я]+) [А-я]+ов", get_replaced_text(replaced, "Ольга")
    ).groups()
    assert (GENDERS[female_name.lower()], GENDERS[male_name.lower()]) == (
        "female",
        "male",
    )


def test_entity_gets_same_surrogate_regardless_of_formatting(replaced):
    area_code, local_number, email = get_replaced_text(replaced, "(202)").split()
    assert email == get_replaced_text(replaced, "ann.b").upper()
    assert f"{area_code[1:-1]}-{local_number}" == get_replaced_text(replaced, "202-")
    assert get_replaced_text(replaced, generate_text("long", 20)).endswith(
        f" {get_replaced_text(replaced, '192.')}"
    )


def test_edge_case_rows_are_unchanged(spark, replaced):
    assert Counter(
        (row["doc_id"], row["text"]) for row in replaced if not row["replaced"]
    ) == Counter(make_edge_case_rows())
    first, second = (row for row in replaced if row["doc_id"] == 0)
    assert first == second
    assert_conflicting_columns_preserved(replaced)
    assert records(replace_personal_data(documents(spark, []), KEY)) == []


def test_collisions_are_resolved_in_a_small_value_space(spark):
    values = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 4)
        for b in range(10)
        for c in range(10)
        for d in range(10)
    ]
    assert len({generate_surrogate(KEY, "ipv4", value, 0) for value in values}) < len(
        values
    )
    entities = create_local_df(
        spark, [("ipv4", value) for value in values], "kind string, value string"
    )
    assigned = assign_surrogates(entities, KEY).collect()
    assert sorted(row.value for row in assigned) == values
    assert len({row.surrogate for row in assigned} - set(values)) == len(values)


def test_surrogates_depend_on_the_key():
    assert generate_surrogate(KEY, "email", "ann@example.com", 0) != generate_surrogate(
        b"another key", "email", "ann@example.com", 0
    )


def test_introduced_names_and_streets_are_replaced_consistently(spark):
    texts = [
        "My name is Oluwaseun Adeyemi and I live at 221 Old Mill Road. Ask for Adeyemi.",
        "Deliver to 221 Old Mill Rd. today",
        "Меня зовут Зульфия",
    ]
    result = records(replace_personal_data(documents(spark, enumerate(texts)), KEY))
    first, second, third = (row["text"] for row in result)
    match = re.fullmatch(
        r"My name is ([A-Z][a-z]+) ([A-Z][a-z]+) and I live at (.+) Road\. Ask for \2\.",
        first,
    )
    assert match and not re.search("Oluwaseun|Adeyemi|Old Mill", first)
    assert (
        shape(match[3]) == shape("221 Old Mill")
        and second == f"Deliver to {match[3]} Rd. today"
    )
    assert re.fullmatch("Меня зовут [А-Я][а-я]+", third) and third != texts[2]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IBAN BE68 5390 0754 7034 BIC GKCCBEBB", ["BE68 5390 0754 7034"]),
        ("pay GB82WEST12345698765432 1500 EUR", ["GB82WEST12345698765432"]),
        ("Mary Jones runs a Jones-owned shop", ["Mary", "Jones", "Jones"]),
        ("a Mary Jones-owned shop. Owned by whom?", ["Mary", "Jones"]),
        ("Maria de la Cruz met Herr von Weber", ["Maria", "Cruz", "Weber"]),
        ("My name is Sanne van der Berg and Berg it stays", ["Sanne", "Berg", "Berg"]),
        ("Maria de la casa", []),
    ],
)
def test_adjacent_words_do_not_affect_entity_detection_or_boundaries(text, expected):
    assert [
        text[mention.start : mention.end] for mention in find_mentions(text)
    ] == expected


def test_surrogates_preserve_surname_hyphens_and_particles(spark):
    texts = ["Mary Smith-Jones, or Mrs Jones", "Peter van Dyke"]
    hyphenated, with_particle = (
        row["text"]
        for row in records(
            replace_personal_data(documents(spark, enumerate(texts)), KEY)
        )
    )
    assert re.fullmatch(r"[A-Z][a-z]+ [A-Z][a-z]+-([A-Z][a-z]+), or Mrs \1", hyphenated)
    assert re.fullmatch("[A-Z][a-zé]+ van [A-Z][a-z]+", with_particle)
    assert not re.search("Mary|Smith|Jones|Peter|Dyke", hyphenated + with_particle)
