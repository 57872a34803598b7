"""Pseudonyms keep formats and link equal values. All values are made up or public test numbers."""

from paysight.llm.pseudonyms import pseudonymized

SECRET = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"
SCHEMA = "doc_id long, text string, id long, body string, found string"


def replaced(spark, *texts):
    rows = [(i, t, 1, "b", "f") for i, t in enumerate(texts)]
    found = {r.doc_id: (r.text, r.n_found) for r in pseudonymized(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    return [found[i] for i in range(len(texts))]


def check_digit_is_right(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def test_equal_values_stay_linked(spark):
    (a, n), (b, m) = replaced(
        spark,
        "4111 1111 1111 1111|2024-02-29|+1 (017) 555-7713|OF.92@MAIL.EXAMPLE.COM|10.0.255.1",
        "4111111111111111|2024-02-29|017-555-7713|of.92@mail.example.com|10.0.255.1",
    )
    a, b = a.split("|"), b.split("|")
    assert n == m == 5
    assert a[0].replace(" ", "") == b[0] != "4111111111111111" and check_digit_is_right(b[0]) and a[0][4] == " "
    assert a[1] == b[1] != "2024-02-29" and len(a[1]) == 10
    assert a[2].startswith("+1 (") and a[2][4:7] + "-" + a[2][9:] == b[2] != "017-555-7713"
    assert a[3].lower() == b[3] != "of.92@mail.example.com" and a[3].endswith("@MAIL.EXAMPLE.COM")
    assert a[4] == b[4] != "10.0.255.1" and all(int(x) < 256 for x in a[4].split("."))


def test_secrets_only_where_assigned(spark):
    (low, n), (high, _), (other, m) = replaced(spark, f'token = "{SECRET}"', f'TOKEN = "{SECRET.upper()}"', f"commit {SECRET}")
    assert low != f'token = "{SECRET}"' and high == low.upper() and len(low) == 50 and (n, m) == (1, 0)
    assert other == f"commit {SECRET}"


def test_other_texts_stay(spark):
    texts = ["", "2024-02-30 300.1.1.1 4111111111111112", "x" * 100000, "version 3.11, 12 of 20", "a @ b", " \n"]
    assert replaced(spark, *texts) == [(t, 0) for t in texts]
    assert replaced(spark, None) == [("", 0)]
    assert pseudonymized(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_different_values_stay_different(spark):
    dates = [f"{y}-{m:02}-{d:02}" for y in range(1980, 1990) for m in range(1, 13) for d in range(1, 29)]
    hosts = [f"10.0.{i // 250}.{i % 250}" for i in range(3000)]
    (new, n), = replaced(spark, " ".join(dates + hosts))
    assert len(set(new.split())) == len(dates) + len(hosts) == len(new.split())
    assert n > len(dates) + len(hosts) - 5


def test_long_names_keep_every_character(spark):
    names = ["n" * 70, "Ab.9_" * 800, "é" * 5 + "x" * 129, "q" * 100_000]
    found = replaced(spark, *[f"to {n}@mail.example.com, soon" for n in names], f"{names[0]}@mail.example.com")
    assert [n for _, n in found] == [1] * 5
    for name, (text, _) in zip(names, found):
        new = text.removeprefix("to ").removesuffix("@mail.example.com, soon")
        assert new != name and len(new) == len(name)
        assert all((a == b) if not a.isascii() or not a.isalnum() else a.isupper() == b.isupper() for a, b in zip(name, new))
    assert found[4][0] == found[0][0][3:-6]
    # The end of a long name changes as much as its beginning.
    assert len(set(found[3][0][-20_000:-10_000])) == 26
