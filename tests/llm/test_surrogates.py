"""Stand-ins for personal data. All names, numbers and credentials are made up for the tests."""

from __future__ import annotations

from reelrank.llm.surrogates import Surrogates, is_card, with_surrogates

SCHEMA = "doc_id long, text string, kinds string"


def replaced(spark, texts: list[str | None]) -> list:
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = with_surrogates(spark.createDataFrame(rows, SCHEMA), "key").collect()
    return [r.text for r in sorted(found, key=lambda r: r.rest.doc_id)]


def test_later_mentions_of_a_name_are_replaced_alike(spark):
    first, other, none = replaced(spark, [
        "Smithson: Mr John Smith called. Smith, or John Smith, said no. Mrs Ada Jones agreed.",
        "Mr Smith left; John stayed.", None])
    assert "Smith " not in first and "Smith," not in first and "John" not in first
    assert first.startswith("Smithson: Mr ") and none is None
    john, smith = first.split(" called")[0].split(" ")[-2:]
    assert f". {smith}, or {john} {smith}, said no. Mrs " in first and "Jones" not in first
    assert other == f"Mr {smith} left; John stayed."


def test_only_card_numbers_count_as_cards(spark):
    kept = ["at 1262304000000 ms", "ISBN 9783161484100", "number 4111111111111112"]
    assert replaced(spark, kept) == kept
    one, two = replaced(spark, ["card 4111 1111 1111 1111 27.", "card 4111111111111111 27.1.2.3"])
    assert one[5:24] != "4111 1111 1111 1111" and is_card(one[5:24]) and one[24:] == " 27."
    assert two[5:21] == one[5:24].replace(" ", "")


def test_short_credentials_stay_distinct_without_new_draws():
    names = Surrogates("key")
    secrets = [f"{i:05d}!" for i in range(3000)] + [f"a{i:04d}" for i in range(3000)]
    found = [names.credential(s) for s in secrets]
    assert len(set(found)) == len(secrets)
    assert all(f[-1] == "!" and f[:5].isdigit() for f in found[:3000])
    assert len(names.credential("x9" * 300)) == 600


def test_many_passwords_in_a_table(spark):
    texts = [f"password={i:05d}!" for i in range(2000)] + [f"Mr Man{chr(97 + i)}ez" for i in range(26)]
    found = replaced(spark, texts)
    assert len(set(found)) == len(texts) and not set(found[:2000]) - {
        t for t in found if t.startswith("password=")}
