"""Round-trip tests for chat formatting and loss masks. All conversations are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import prose, add_conflicting_columns
from webmart.llm.chat import ChatFormat, format_conversations, span_mask
from webmart.llm.vocabulary import load_vocabulary
from webmart.runtime import create_literal_df

COLUMNS = {"conv_id": "bigint", "turn": "int", "role": "string", "text": "string"}


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def chat(request):
    return ChatFormat(load_vocabulary(request.param))


@pytest.fixture
def formatted(spark, chat):
    def format_rows(turns, **options) -> list:
        turns_df = add_conflicting_columns(
            create_literal_df(spark, turns, COLUMNS), "part", "turns"
        )
        return sorted(
            format_conversations(turns_df, chat, **options).collect(),
            key=lambda r: r.part,
        )

    return format_rows


def learned(chat, example) -> list[str]:
    return chat.masked_texts(np.array(example.input_ids), np.array(example.loss_mask))


def test_renders_conversation_with_loss_mask(formatted, chat):
    turns = [
        (1, 2, "assistant", " Hi </s>"),
        (1, 0, "system", "C:\\x"),
        (1, 1, "user", "Hello"),
    ]
    (example,) = formatted(turns)
    assert example.text == r"<s>[SYS]C:\x[/SYS][INST]Hello[/INST][REPLY] Hi <\/s></s>"
    assert learned(chat, example) == [" Hi </s>"]
    (with_closing_loss,) = formatted(turns, learn_closing=True)
    assert with_closing_loss.loss_mask == [*example.loss_mask[:-1], True]


def test_span_mask_matches_brute_force(chat):
    encoding = chat.vocabulary.encode_with_offsets(prose(1) + " 🌿🌿")
    spans = np.sort(
        np.random.default_rng(1).integers(0, encoding.ends[-1] + 1, 40)
    ).reshape(-1, 2)
    expected = [
        any(max(token_start, start) < min(token_end, end) for start, end in spans)
        for token_start, token_end in zip(encoding.starts, encoding.ends)
    ]
    assert span_mask(encoding, *spans.T).tolist() == expected


def test_arbitrary_text_round_trips_without_special_token_injection(formatted, chat):
    rng = random.Random(7)
    special_tokens = chat.vocabulary.special_strings()
    fragments = [*special_tokens, *"<[\\\\ \n$é🌿\0", "/s>", "INST]", "<\\/s>", "word"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", ""]
    turns = [(n // 4, n % 4, rng.choice(roles), random_text()) for n in range(1_200)]
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, *turn in turns:
        turns_by_conv_id[conv_id].append(tuple(turn))
    special_ids = set(chat.vocabulary.encode_with_offsets("".join(special_tokens)).ids)

    examples = formatted(rng.sample(turns, len(turns)))
    assert len(examples) == len(turns_by_conv_id)
    for example in examples:
        expected_turns = turns_by_conv_id[example.conv_id]
        assert chat.vocabulary.decode(example.input_ids) == example.text
        assert chat.template.parse(example.text) == expected_turns
        assert learned(chat, example) == [
            t for role, t in expected_turns if role == "assistant" and t
        ]
        num_markers = 1 + sum(
            2 if role in chat.template.roles else 3 for role, _ in expected_turns
        )
        assert sum(token in special_ids for token in example.input_ids) == num_markers


def test_orders_null_tied_and_duplicate_turns_deterministically(formatted, chat):
    turns = [
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, None, None),
        (None, "x", ""),
    ]
    (example,) = formatted([(None, *turn) for turn in turns])
    expected = [("x", ""), ("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert chat.template.parse(example.text) == expected and not any(example.loss_mask)


@pytest.mark.parametrize("conv_id", [1, None])
def test_split_conversation_matches_unsplit_output(formatted, conv_id):
    turns = [
        (conv_id, n, ["user", "assistant"][n % 2], prose(n, 20)) for n in range(-5, 200)
    ]
    turns += [
        (conv_id, None, "system", "first"),
        (conv_id, 50, "assistant", prose(1, 30_000)),
    ]
    turns += [(conv_id, 2**31 - 1, "user", "again")] * 3_000
    (unsplit,), parts = formatted(turns), formatted(turns, max_part_chars=20_000)
    assert unsplit.is_whole and not any(part.is_whole for part in parts)
    assert sum(len(part.text) > 21_000 for part in parts) == 1
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_empty_input_returns_no_examples(formatted):
    assert formatted([]) == []
