"""Chat formatting that proves itself: every turn is rendered, parsed again and compared with its source.

    conversation = begin, { turn }
    turn         = opening marker, body, closing marker

A turn that does not come back unchanged is escaped more thoroughly and tried again, so a text can neither close
its own turn nor forge another, and a harmless text is never touched. Only built-in functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    forall,
    get,
    isnull,
    lag,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
    zip_with,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.llm.corpus import to_valid_utf8
from idweave.llm.spans import let, prefix_scan, with_slicer

# The opening and closing marker of each usual role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format, with the parser and the escapes that follow from them.

    A role without markers of its own gets ``other_markers``, and its URL-encoded name as the body's first line.
    A control string inside a body is escaped by a backslash after its first character.
    """

    begin: str = "<s>"
    role_markers: Mapping[str, tuple[str, str]] = field(
        default_factory=ROLE_MARKERS.copy
    )
    other_markers: tuple[str, str] = ("[TURN]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Markers that cannot run into each other let a conversation be verified one turn at a time.
        for one, other in product(self.controls, repeat=2):
            overlapping = (one != other and one in other) or any(
                other.startswith(one[i:]) for i in range(1, len(one))
            )
            if overlapping or len(one) < 2 or "\\" in one:
                raise ValueError(
                    f"{one!r} must have two characters or more, no backslash, and not overlap {other!r}"
                )

    @property
    def controls(self) -> list[str]:
        """Every string that the parser treats as structure."""
        return sorted(
            {self.begin, *self.other_markers, *chain(*self.role_markers.values())}
        )

    def escape(self, body: Column, escapes_too: bool) -> Column:
        """Break up control strings and, with ``escapes_too``, lengthen what already looks like an escaped one."""
        return regexp_replace(
            body, self._first_characters(r"\\*+" if escapes_too else ""), r"$1\\"
        )

    def unescape(self, body: Column) -> Column:
        """Take one backslash out of every escaped control string."""
        return regexp_replace(body, self._first_characters(r"\\++") + r"\\", "$1")

    def frame(self, role: Column, body: Column) -> Column:
        """One turn: ``body`` between the markers of ``role``."""

        def between(opening: str, closing: str) -> Column:
            return concat(lit(opening), body, lit(closing))

        usual = (
            when(role == name, between(*markers))
            for name, markers in self.role_markers.items()
        )
        return coalesce(*usual, between(*self.other_markers))

    def heading(self, role: Column) -> Column:
        """What precedes the text in the body of a turn of ``role``."""
        return when(role.isin(*self.role_markers), "").otherwise(
            concat(url_encode(role), lit("\n"))
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted conversation as an array of ``role`` and ``text``; null if it breaks the grammar."""
        control = f"{self._could_start}(?:{'|'.join(map(re.escape, self.controls))})"

        def read(markers: Column, gaps: Column) -> Column:
            def turn_at(i: Column) -> Column:
                pair = F.slice(markers, i + 1, 2)
                turn = let(
                    self.unescape(get(gaps, i + 1)),
                    lambda body: self._read_turn(pair, body),
                )
                return when(get(gaps, i + 2) == "", turn)

            def checked(turns: Column) -> Column:
                begun = formatted.startswith(self.begin) & (get(gaps, 1) == "")
                return when(begun & forall(turns, lambda turn: turn.isNotNull()), turns)

            openings = F.filter(
                transform(markers, lambda _, i: i), lambda i: i % 2 == 1
            )
            return let(transform(openings, turn_at), checked)

        found = regexp_extract_all(formatted, lit(control), 0)
        return let(
            found,
            lambda markers: let(
                split(formatted, control), lambda gaps: read(markers, gaps)
            ),
        )

    def _read_turn(self, markers: Column, body: Column) -> Column:
        heading = substring_index(body, "\n", 1)
        named = _turn(try_url_decode(heading), substr(body, length(heading) + 2))
        usual = (
            when(markers == lit(list(pair)), _turn(lit(role), body))
            for role, pair in self.role_markers.items()
        )
        return coalesce(
            *usual,
            when(
                (markers == lit(list(self.other_markers))) & body.contains("\n"), named
            ),
        )

    @property
    def _could_start(self) -> str:
        """A pattern that rules out nearly every place in a text with one test instead of one per control string."""
        return f"(?=[{re.escape(''.join(sorted({control[0] for control in self.controls})))}])"

    def _first_characters(self, backslashes: str) -> str:
        """A pattern for the first character of a control string that has ``backslashes`` before its rest."""
        starts = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"{self._could_start}({'|'.join(starts)})"


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def render_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """For each row of ``conv_id``, ``turn``, ``role`` and ``text``, the ``rendered`` turn in place of the text.

    ``escape_level`` is 0 if the text came back as it is, 1 if control strings had to be escaped, and 2 if escapes
    had to be too. A null role or text counts as empty. A template under which no level works raises an error.
    """
    role, text = col("role"), col("text")
    body = concat(template.heading(role), text)

    def attempt(level: int, escaped: Column) -> Column:
        def accepted(rendered: Column) -> Column:
            recovered = template.parse(concat(lit(template.begin), rendered))
            outcome = struct(
                rendered.alias("rendered"), lit(level).alias("escape_level")
            )
            return when(recovered == array(_turn(role, text)), outcome)

        return let(template.frame(role, escaped), accepted)

    levels = (
        body,
        template.escape(body, escapes_too=False),
        template.escape(body, escapes_too=True),
    )
    failure = raise_error(
        concat(lit("The template cannot tell apart turns of the role "), role)
    )
    outcome = coalesce(
        *(attempt(level, escaped) for level, escaped in enumerate(levels)), failure
    )
    sources = turns.select(
        "conv_id",
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    rendered = sources.select(
        "conv_id", "turn", "role", with_pushdown_barrier(outcome).alias("outcome")
    )
    return rendered.select("conv_id", "turn", "role", "outcome.*")


def format_conversations(
    turns: DataFrame, template: Template = Template(), turns_per_part: int | None = None
) -> DataFrame:
    """``conv_id``, ``part``, the ``formatted`` text, its ``loss_spans`` and ``n_escaped``, the turns that were escaped.

    The loss spans cover the texts of the trained roles and nothing else. A conversation stays whole, as part 0, and
    must then fit in one row. Given ``turns_per_part``, it is instead cut after about that many turns at a time, but
    only after a reply, so that no reply loses its prompt. Each part is formatted like a conversation of its own.

    Turns go by ``turn``, nulls last, and ties by role and text. Repeated rows are repeated turns, rows
    without ``conv_id`` are one conversation, other columns are ignored, and an empty table gives no rows.
    """
    in_order = struct(
        isnull("turn").alias("unnumbered"), "turn", "role", "rendered", "escape_level"
    )
    parts = _assign_parts(
        render_turns(turns, template), in_order, template, turns_per_part
    ).groupBy("conv_id", "part")

    def loss_span(turn: Column, end: Column) -> Column:
        def inside(role: str) -> Column:
            opening, closing = template.role_markers.get(role, template.other_markers)
            start = (
                end
                - length(turn["rendered"])
                + len(opening)
                + length(template.heading(lit(role)))
            )
            return struct(start.alias("start"), (end - len(closing)).alias("end"))

        return coalesce(
            *(
                when(turn["role"] == role, inside(role))
                for role in template.trained_roles
            )
        )

    ends = prefix_scan(transform("turns", lambda turn: length(turn["rendered"])))
    spans = zip_with(
        "turns", ends, lambda turn, end: loss_span(turn, end + len(template.begin))
    )
    return parts.agg(sort_array(collect_list(in_order)).alias("turns")).select(
        "conv_id",
        "part",
        concat(lit(template.begin), array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        array_compact(spans).alias("loss_spans"),
        size(F.filter("turns", lambda turn: turn["escape_level"] > 0)).alias(
            "n_escaped"
        ),
    )


def _assign_parts(
    rendered: DataFrame, order: Column, template: Template, turns_per_part: int | None
) -> DataFrame:
    """Add ``part``. Prompts and the replies to them make an exchange, which goes where its first turn falls."""
    if not turns_per_part:
        return rendered.withColumn("part", lit(0).cast("long"))
    conversation = Window.partitionBy("conv_id").orderBy(order)
    is_reply = col("role").isin(*template.trained_roles)
    opening = when(
        ~is_reply & lag(is_reply).over(conversation),
        row_number().over(conversation) - 1,
    ).otherwise(0)
    exchange = F.max("opening").over(
        conversation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rendered.withColumn("opening", opening).withColumn(
        "part", floor(exchange / turns_per_part)
    )


def summarize_formatted_conversations(
    conversations: DataFrame, template: Template = Template()
) -> DataFrame:
    """Counts and digests of what formatted conversations hold, to be compared with those of their source.

    Per row of ``format_conversations``: ``conv_id``; ``n_turns`` and ``turns_sha256``, over the role and the text of
    each parsed turn, each followed by a line break; ``loss_chars`` and ``loss_sha256``, of ``text_under_mask``; and
    ``formatted_chars``.
    """
    formatted = col("formatted")

    def of_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        digest = sha2(array_join(lines, ""), 256)
        return struct(
            size(turns).cast("long").alias("n_turns"), digest.alias("turns_sha256")
        )

    def of_loss(spoken: Column) -> Column:
        return struct(
            length(spoken).cast("long").alias("loss_chars"),
            sha2(spoken, 256).alias("loss_sha256"),
        )

    # Each is reduced to its digest before the other is begun, so the copies that they make are not held together.
    turns = let(template.parse(formatted), of_turns).alias("turns")
    loss = let(
        extract_loss_text(formatted, col("loss_spans"), template), of_loss
    ).alias("loss")
    found = with_pushdown_barrier(
        struct(turns, loss, length(formatted).cast("long").alias("formatted_chars"))
    )
    digests = conversations.select("conv_id", found.alias("found"))
    return digests.select(
        "conv_id", "found.turns.*", "found.loss.*", "found.formatted_chars"
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """What a model is trained to say: the loss spans of a formatted text, unescaped, with nothing between them."""
    spoken = with_slicer(
        formatted,
        lambda cut: transform(
            loss_spans, lambda span: template.unescape(cut(span["start"], span["end"]))
        ),
    )
    return array_join(spoken, "")
