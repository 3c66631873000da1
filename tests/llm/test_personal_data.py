import random
import re

from starweave.llm.personal_data import emission_weights, find_personal_data, linked_spans, luhn, pattern_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_spans_equal_those_of_the_plain_patterns():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab@@..-+ 1234567890()%é") for _ in range(rng.randint(1, 90))) for _ in range(5000)]
    for text in [*texts, "1.2.3.4.5.6.7.8", "1..2.3.4.5", "0001.2.3.255", "a@b@c.d@e.f"]:
        assert pattern_spans(text) == list(plain_spans(text)), text


def test_long_runs_take_linear_time():
    assert pattern_spans("a" * 300_000) == pattern_spans("1" * 300_000) == []


def test_repeated_data_is_linked():
    # Contact data made up for the test.
    text = "Call +1 (626) 555-5759 or write to anna.keller@mail.example.com. Later: 626-555-5759, 4929 and other words."
    weights = emission_weights({"10-": [3, 0, 0, 0, 4], "4": [500, 0, 0, 0, 9]})
    found = linked_spans(text, pattern_spans(text), weights)
    assert [(kind, text[a:b]) for kind, a, b in found] == [("phone_mention", "626-555-5759")]


def mentions(text, counts):
    found = linked_spans(text, pattern_spans(text), emission_weights(counts))
    return [(kind, text[a:b]) for kind, a, b in found]


def test_repeats_are_found_in_any_corpus_and_number():
    # Contact data made up for the test.
    counts = {"10-": [1000, 0, 0, 0, 0], "0a": [10**9, 0, 0, 0, 0], "4": [0, 0, 0, 9000, 0]}
    text = "Call +1 (626) 555-5759 in 2024." + " Or 626-555-5759 now." * 50
    assert mentions(text, counts) == [("phone_mention", "626-555-5759")] * 50
    assert mentions("Mail anna.keller@mail.example.com, says anna.keller today.", counts) == [
        ("email_mention", "anna.keller")]


def test_similar_forms_are_linked():
    # Contact and card data made up for the test.
    assert mentions("Card 4111 1111 1111 1111, not 4111-1111-1111-1112 or 4111 1111 1111 1113.", {}) == [
        ("card_mention", "4111-1111-1111-1112"), ("card_mention", "4111 1111 1111 1113")]
    assert mentions("Call +1 (626) 555-5759; in 2024 626 555 5759 was new.", {}) == [("phone_mention", "626 555 5759")]
    assert mentions("Call +1 (626) 555-5759, rooms 4 626 555 5759 1", {}) == [("phone_mention", "626 555 5759")]
    assert mentions("Write to anna@mail.example.com. Yours, anna", {}) == [("email_mention", "anna")]


def test_slips_in_long_names_are_found_in_linear_memory():
    # A user name of random letters made up for the test.
    rng = random.Random(6)
    user = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    slips = [user[:-1], "x" + user, user[:500_000] + "?" + user[500_001:], user[:7] + user[8:]]
    text = f"{user}@mail.example.com " + " and ".join(slips) + f" but not {user[2:]}"
    assert mentions(text, {}) == [("email_mention", slip) for slip in slips]
    for length in (63, 64, 65, 66):
        form = user[:length]
        assert mentions(f"{form}@mail.example.com {form[1:]} {form[:-1]}x y{form} {form[:20]}{form[22:]}", {}) == [
            ("email_mention", form[1:]), ("email_mention", form[:-1] + "x"), ("email_mention", "y" + form)]


def test_clean_and_odd_texts_have_no_spans(odd_docs, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r["pattern_spans"] or r["linked_spans"] for r in rows)
    assert find_personal_data(no_docs).count() == 0
