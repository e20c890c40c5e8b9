"""Test template compilation, template sandboxing and lossless chat formatting.

All chat turns are synthetic.
"""

import hashlib
import random

import pytest

from lakeflume.llm import templates
from lakeflume.llm.chat_format import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    compute_audit_digests,
)
from lakeflume.llm.templates import TemplateError, compile_template
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df


def create_turns_df(spark, rows):
    return create_df(spark, "conv_id long, turn long, role string, text string", rows)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{% for n in ns %}{{ n }}{{ '.' if loop.last else ', ' }}{% endfor %}",
            "1, 2, 3.",
        ),
        (
            "{% for n in ns %}{% if n > 2 %}c{% elif n % 2 %}a{% else %}b{% endif %}{% endfor %}",
            "abc",
        ),
        (
            "{% set name = user.name | trim | upper %}{# unseen #}{{ name + '!' }}",
            "KIM!",
        ),
        ("{{ ns[-1] - (ns | length) }}{{ ns[9] }}{{ user.age or 'none' }}", "0none"),
        ("{{ 2 in ns and not missing and user['name'] not in ['x'] }}", "True"),
        ("{{ user.name.__class__ }}{{ ns.append }}{{ user.keys }}", ""),
    ],
)
def test_renders_supported_template_syntax(source, text):
    assert (
        compile_template(source, {})(ns=[1, 2, 3], user={"name": " kim "}).text == text
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ [n for n in ns] }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ name | eval }}",
        "{{ 1 + }}",
        "{{ unclosed",
        "{% if a %}",
        "{% if a %}{% endfor %}",
        "{% import os %}",
        "{% set bos = 'x' %}",
    ],
)
def test_rejects_invalid_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"bos": "<s>"})


def test_folds_constants_into_adjacent_text():
    source = (
        "a{{ bos + 'b' }}{% if size > 1 %}c{% else %}{{ 1 % 0 }}{% endif %}{{ name }}"
    )
    folded = templates.fold_constants(
        templates.parse(source), {"bos": "<s>", "size": 2}
    )
    assert folded == templates.fold_constants(templates.parse("a<s>bc{{ name }}"), {})
    assert len(folded.children) == 2


def test_delimits_turns_and_escapes_control_strings(spark):
    rows = [
        (1, 2, "assistant", "é😀</s>"),
        (1, 1, "user", "[INST]\\"),
        (1, 0, "system", "Be brief"),
    ]
    [row] = format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted == (
        r"<s>[ROLE]system[SAYS]Be brief[/ROLE][INST][\INST]\\[/INST][ANSWER]é😀<\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"é😀<\/s>"]


def test_custom_template_can_include_end_marker_in_loss_span(spark):
    turn_template = "{% generation %}{{ m.text + end }}{% endgeneration %} "
    source = "{% for m in messages %}" + turn_template + "{% endfor %}"
    custom_format = ChatFormat(source, {"end": "<|end|>"}, ("<|end|>",))
    [row] = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "<|end|>")]), custom_format
    ).collect()
    assert (row.formatted, row.loss_spans) == (r"<\|end|><|end|> ", [(0, 15)])


@pytest.mark.parametrize("limits", [{}, {"part_turns": 7, "part_chars": 90}])
def test_edge_case_conversations_round_trip(spark, limits):
    rng = random.Random(1)
    fragments = [*INSTRUCT.control, "\\", "[", "<", "/s>", "\n", "é", "ok"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, 1, 1, *range(20)]),
            rng.choice([None, *range(-9, 30)]),
            role,
            text,
        )
        for _ in range(60)
        for role, text in [
            ("user", make_random_text()),
            ("assistant", make_random_text()),
            (make_random_text(), make_random_text()),
            (None, None),
        ]
    ]
    rows += [*rows[:20], (30, 0, "assistant", generate_text(1, 200_000))]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    formatted_df = format_conversations(
        add_conflicting_columns(create_turns_df(spark, rows)), **limits
    )
    assert_same_rows(
        compute_audit_digests(formatted_df).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_audit_digests(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )
