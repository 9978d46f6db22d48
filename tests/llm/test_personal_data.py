"""Test PII seed spans against reference regexes, and the extra matches found by bootstrapping.

All addresses, numbers and credentials here are synthetic.
"""

import hashlib
import random
import re

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_numbered_docs,
    read_texts_by_id,
    table,
    add_conflicting_columns,
)
from webmart.llm import queries
from webmart.llm.personal_data import find_personal_data, redact_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_learned_values(docs) -> dict[str, str]:
    return {
        row.text[span.start : span.end]: span.kind
        for row in find_personal_data(docs).collect()
        for span in row.spans
        if span.learned
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- ()_1a🌿é\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "000000000000255.",
        "+1 (555) 010-99",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "00000000000000", "99"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1_500)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "+30569309025904"]
    for row in find_personal_data(make_numbered_docs(spark, texts)).collect():
        seed_spans = [
            (span.kind, span.start, span.end) for span in row.spans if not span.learned
        ]
        assert seed_spans == reference_spans(row.text), row.text


def test_corpus_digests_match_reference_regexes(spark, store_dir):
    texts = read_texts_by_id(store_dir)
    rows = queries.personal_data_spans(spark, store_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_bootstrapping_learns_patterns_and_values_iteratively(
    spark, without_broadcasts
):
    local_numbers = [f"020 7946 01{n:02d}" for n in range(8)]
    texts = [f"Ring me on +44 20 7946 09{n:02d}" for n in range(40)]
    texts += [f"Ring me on {number}" for number in local_numbers]
    # No seed follows "fax", so that context can only be learned from the first iteration's values.
    texts += [f"Fax: {number}" for number in [*local_numbers, "ext-5512"]]
    texts += [f"Order number 7788-{n:04d} of 2024-01-15" for n in range(9)]
    texts += ["Ring me on Monday", "Or try EXT-5512 later"]
    expected = dict.fromkeys([*local_numbers, "ext-5512", "EXT-5512"], "phone")
    assert collect_learned_values(make_numbered_docs(spark, texts)) == expected


def test_learned_format_detects_phone_adjacent_to_another_number(spark):
    texts = [
        f"{word} +1 (202) 555-010{n}"
        for n, word in enumerate(["one", "two", "six", "ten"])
    ]
    texts += ["or +1 (202) 555-0199 203.0.113.7", "part 202-555 0100"]
    assert collect_learned_values(make_numbered_docs(spark, texts)) == {
        "+1 (202) 555-0199": "phone"
    }


def test_bootstrapping_ignores_ambiguous_contexts_and_duplicates(spark):
    texts = [f"see user{n}@example.org" for n in range(5)] + [
        f"see fig_{n}00" for n in range(5)
    ]
    texts += ["near 192.0.2.1"] * 50 + ["near exit_12"]
    assert collect_learned_values(make_numbered_docs(spark, texts)) == {}


def test_redaction_replaces_only_detected_spans(spark):
    padding = "é🌿" * 300
    cases = {
        "ann@example.org": "[EMAIL]",
        f"{padding} 192.0.2.7, {padding} bo@example.org!": f"{padding} [IP], {padding} [EMAIL]!",
        "root@192.0.2.7 is one address": "[EMAIL] is one address",
        'Password = "hunter2hunter2" ok': 'Password = "[SECRET]" ok',
        "token: internationalisation, version 2.0": "token: internationalisation, version 2.0",
        "x@y.z " * 20_000: "[EMAIL] " * 20_000,
        "a@b" + ".c" * 50_000 + " " + "1 " * 50_000: "[EMAIL] " + "1 " * 50_000,
        "a" * 300_000 + "@": "a" * 300_000 + "@",
    }
    redacted = redact_personal_data(make_numbered_docs(spark, cases)).select(
        "doc_id", "text"
    )
    assert sorted(collect_rows(redacted)) == list(enumerate(cases.values()))


def test_redaction_preserves_all_edge_case_rows(spark, odd_docs):
    def make_extra_docs(text: str):
        return add_conflicting_columns(
            table(spark, [(None, text, None), (7, text, "a"), (7, text, "a")])
        )

    redacted = redact_personal_data(
        odd_docs.union(make_extra_docs("to a@example.org"))
    ).collect()
    assert_conflicting_columns_preserved(redacted)
    assert_same_rows(redacted, odd_docs.union(make_extra_docs("to [EMAIL]")))


def test_empty_input_returns_no_spans(no_docs):
    assert find_personal_data(no_docs).collect() == []
