"""Test normalizing JSON chat layouts to turns, and formatting and parsing training text. All chats are synthetic."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from tests.build import records, values
from ticketlake.llm import chat, chat_layouts
from ticketlake.llm.chat_layouts import Layout, TurnMapping
from ticketlake.sources.tables import create_local_df

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def convert(spark, raw_records, **options):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record, 0)
        for record in raw_records
    ]
    return chat_layouts.normalize_turns(
        create_local_df(spark, "record string, turns int", rows).coalesce(1), **options
    )


def pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_normalizes_each_layout_to_canonical_turns(spark):
    mixed = [
        {"role": "user", "content": [{"type": "text", "text": "Q"}]},
        {"role": "assistant", "content": "A"},
    ]
    cases = [
        ({"messages": mixed}, SAMPLE_TURNS),
        (
            {"system": [{"type": "text", "text": "S"}, "!"], "messages": mixed},
            [("system", "S!"), *SAMPLE_TURNS],
        ),
        ({"system": {"note": "S"}, "messages": mixed}, None),
        (
            {
                "messages": [
                    *mixed,
                    {
                        "role": "user",
                        "content": [{"type": "result", "content": "lost"}],
                    },
                ]
            },
            None,
        ),
        ({"messages": [*mixed, "lost"]}, None),
        ({"messages": []}, []),
        (
            '{"question": "\\ud800", "answer": 1.50}',
            [("user", "?"), ("assistant", "1.50")],
        ),
        (
            {
                "id": 1,
                "messages": [
                    {"role": role, "content": text} for role, text in SAMPLE_TURNS
                ],
            },
            SAMPLE_TURNS,
        ),
        (
            {"messages": [{"role": "tool", "content": None}, {"content": "x"}]},
            [("tool", ""), ("", "x")],
        ),
        (
            {"messages": [{"role": "user", "content": [{"text": "a"}, {"text": "é"}]}]},
            [("user", "aé")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            SAMPLE_TURNS,
        ),
        ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, SAMPLE_TURNS[1:]),
        ({"instruction": "Q", "input": "", "output": "A"}, SAMPLE_TURNS),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            [("user", "Q\n\nC"), ("assistant", "A")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            [("system", "S"), *SAMPLE_TURNS],
        ),
        ({"question": "Q", "answer": "A", "system": None}, SAMPLE_TURNS),
        ({"question": {"text": "Q"}, "answer": "A"}, None),
        *(
            (invalid_record, None)
            for invalid_record in ({}, None, "", "[1]", "{", "[" * 100_000)
        ),
    ]
    actual = values(convert(spark, [record for record, _ in cases]), "turns")
    assert list(map(pairs, actual)) == [turns for _, turns in cases]


def test_fingerprint_depends_only_on_json_paths_and_can_be_pinned(spark):
    raw_records = [
        {"a": [{"b": 1}], "c": {"d": "Q"}},
        {"c": {"d": "other"}, "a": [{"b": 2}, {"b": 3}]},
        {"c": {"d": "A"}},
    ]
    report = sorted(
        values(
            chat_layouts.build_layout_report(convert(spark, raw_records)),
            "records",
            "layout",
            "fingerprint",
        )
    )
    assert [row[:2] for row in report] == [(1, None), (2, None)]
    layouts = [
        Layout("asks", [TurnMapping("user", "c.d")]),
        Layout("answers", [TurnMapping("assistant", "c.d")]),
    ]
    actual = values(
        convert(spark, raw_records, layouts=layouts, pinned={report[0][2]: "answers"}),
        "turns",
    )
    assert list(map(pairs, actual)) == [
        [("user", "Q")],
        [("user", "other")],
        [("assistant", "A")],
    ]


def test_format_chats_returns_text_and_loss_spans(spark):
    chats = [
        ([("user", "</s>"), ("assistant", "🙂\\")],),
        ([(None, None)],),
        ([],),
        (None,),
    ]
    chats_df = create_local_df(spark, f"turns {chat_layouts.TURNS_SCHEMA}", chats)
    formatted_df = chat.format_chats(chats_df.withColumn("text", F.lit(1)))
    assert values(formatted_df, "text", "loss_spans") == [
        (
            "<|im_start|>user<|im_sep|><\\/s><|im_end|><|im_start|>assistant<|im_sep|>🙂\\\\<|im_end|>",
            [{"start": 72, "end": 75}],
        ),
        ("<|im_start|><|im_sep|><|im_end|>", []),
        ("", []),
        (None, None),
    ]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\<[|>\n$🙂",
        *"<|im_end|> <|im_end| <|im_sep|> <|im_start|> </s> <\\/s> [INST] [/INST]".split(),
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [(rng.choice(("assistant", random_text())), random_text()) for _ in range(4)]
        for _ in range(300)
    ]
    chats.append([("assistant", "</s>\\" * 100_000)])
    formatted_df = chat.format_chats(
        create_local_df(spark, f"turns {chat_layouts.TURNS_SCHEMA}", zip(chats)),
        template,
    )
    text = F.col("text")
    parsed_columns = {
        "turns": chat.parse_turns(text, template),
        "trained": chat.extract_loss_span_texts(text, F.col("loss_spans")),
    }
    for turns, row in zip(
        chats, records(formatted_df.withColumns(parsed_columns)), strict=True
    ):
        assert pairs(row["turns"]) == turns
        assert row["trained"] == [
            content for role, content in turns if role == "assistant"
        ]
        assert (
            row["text"].count(template.opening)
            == row["text"].count(template.closing)
            == len(turns)
        )


def test_processes_record_with_many_turns_within_time_limit(spark):
    messages = [
        {"role": role, "content": f"é{index} " * 5}
        for index in range(25_000)
        for role, _ in SAMPLE_TURNS
    ]
    start_time = time.monotonic()
    formatted_df = chat.format_chats(convert(spark, [{"messages": messages}]))
    [(loss_span_texts,)] = values(
        formatted_df.select(
            chat.extract_loss_span_texts(F.col("text"), F.col("loss_spans"))
        )
    )
    assert loss_span_texts == [message["content"] for message in messages[1::2]]
    assert time.monotonic() - start_time < 60


def test_handles_empty_input(spark):
    assert values(chat.format_chats(convert(spark, []))) == []
