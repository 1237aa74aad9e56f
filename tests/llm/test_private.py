import re

from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm.private import find_private, find_private_data, luhn, mask


def by_patterns(text):
    """The same spans from plain regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15],
    }


# Made-up contact details in odd surroundings.
PIECES = ["a", "é", "ab.c", "@", ".", "+", "-", " ", "(", ")", "1", "12", "255", "256", "0007", "+1 (325) 555-8012", "x@mail.example.com",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "://", "http", "\n", "_", "%"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14))
def test_equals_patterns(pieces):
    text = "".join(pieces)
    got = find_private(text)
    for kind, spans in by_patterns(text).items():
        assert [(a, b) for k, a, b in got if k == kind] == spans, (text, kind)


def test_cues_and_masking():
    text = 'Log in at https://ann:pw1@host.example or use token = "24be64439e3e49cf" now; the token was lost.'
    spans = find_private(text)
    assert mask(text, spans) == 'Log in at <login> or use token = "<account>" now; the token was lost.'


def test_account_numbers_in_groups_and_cues_in_any_case():
    # Specimen account numbers and a made-up key.
    for text, want in [
        ("IBAN: DE89 3704 0044 0532 0130 00 and more", "IBAN: <account> and more"),
        ("iban BE68 5390 0754 7034 then pay", "iban <account> then pay"),
        ("Iban is GB82 WEST 1234 5698 7654 32.", "Iban is <account>."),
        ("IBAN=NO9386011117947", "IBAN=<account>"),
        ("IBAN: DE88 3704 0044 0532 0130 00", "IBAN: DE88 3704 0044 0532 0130 00"),
        ("\u0130 API key: a1b2c3d4, aPi_KeY=a1b2c3d4", "\u0130 API key: <account>, aPi_KeY=<account>"),
    ]:
        assert mask(text, find_private(text)) == want


def test_secrets_are_masked_whole_and_dates_are_not():
    # Made-up secrets and numbers.
    for text, want in [
        ("password: Summer24!xyz#9 and", "password: <account> and"), ("password: p@ss!w0rd99", "password: <account>"), ("Password = correcthorsebattery.", "Password = <account>."),
        ('secret: "two words 77" next', 'secret: "<account>" next'), ("account number 1234 5678 9012 was", "account number <account> was"), ("passport no: none", "passport no: none"),
        ("passport X1234567", "passport <account>"), ("ssn 078-05-1120.", "ssn <account>."), ("passport 2024-05-01", "passport 2024-05-01"), ("token 2023-2024", "token 2023-2024"),
        ("the password changed yesterday", "the password changed yesterday"), ("token holders agreed", "token holders agreed"),
    ]:
        assert mask(text, find_private(text)) == want


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "+1" + " " * 300_000, "1 " * 150_000,
                 "ssn " + "1" * 300_000 + "_", "password: " + "x" * 300_000 + "." * 1000, "password " * 30_000):
        find_private(text)


def test_frame(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "é me@example.org", 7), (3, "é me@example.org", 7)], "id int, text string, spans int")
    got = find_private_data(docs, masked=True).collect()
    assert [(r.id, r.text, [tuple(s) for s in r.spans]) for r in sorted(got, key=lambda r: r.id)] == [
        (1, "", []), (2, "", []), (3, "é <email>", [("email", 2, 16)]), (3, "é <email>", [("email", 2, 16)])]
    assert find_private_data(docs.limit(0)).count() == 0
