r"""Chat formatting that is proved by parsing it back, in built-in functions only.

The grammar is ``conversation := (turn_start role role_end text turn_end "\n")*``. Inside a role or
a text, ``\uXXXX`` stands for a backslash or for the first character of one of the markers. Each
turn is rendered as it is, parsed, and compared with its source. Only if they differ is it escaped,
first lightly and then fully, so that ordinary text reaches the model untouched.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm.batches import text_or_empty
from cohortwise.llm.places import with_group_row_index
from cohortwise.storage import materialize

BACKSLASH = "\\"
TURNS_PER_PART = 256


def _unicode_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers of a turn, with the renderer, the escapes and the parser they define."""

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in self.role_markers:
            if not marker or marker[0].isalnum() or BACKSLASH in marker:
                raise InvalidInputError(
                    f"a marker must start with a symbol and hold no backslash: {marker!r}"
                )
        if any(
            self.turn_start in other for other in (self.role_end, self.turn_end + "\n")
        ):
            raise InvalidInputError(
                "the start of a turn must not occur in the other markers"
            )

    @property
    def text_markers(self) -> tuple[str, ...]:
        """The strings that a text must not show."""
        return self.turn_start, self.turn_end

    @property
    def role_markers(self) -> tuple[str, ...]:
        """The strings that a role must not show."""
        return *self.text_markers, self.role_end

    def render(self, role: Column, text: Column) -> Column:
        """One turn from a role and a text that are already escaped."""
        start, middle, end = map(
            F.lit, (self.turn_start, self.role_end, self.turn_end + "\n")
        )
        return F.concat(start, role, middle, text, end)

    def unescape(self, text: Column) -> Column:
        """What an escaped role or text stands for."""
        escaped = [marker[0] for marker in self.role_markers] + [BACKSLASH]
        return _replace_each(
            text, {_unicode_escape(character): character for character in escaped}
        )

    def parse(self, formatted: Column) -> Column:
        """The ``(role, text)`` turns of a formatted text, unescaped.

        A turn that breaks the grammar is null, and so is the array if anything precedes the turns.
        """
        pieces = F.split(formatted, f"\\Q{self.turn_start}\\E")
        turns = F.transform(
            F.filter(pieces, lambda _, place: place > 0), self._parse_turn
        )
        return F.when((formatted == "") | formatted.startswith(self.turn_start), turns)

    def _parse_turn(self, piece: Column) -> Column:
        role = F.substring_index(piece, self.role_end, 1)
        rest = F.substr(piece, F.length(role) + len(self.role_end) + 1)
        text = F.substring_index(rest, self.turn_end, 1)
        turn = F.struct(
            self.unescape(role).alias("role"), self.unescape(text).alias("text")
        )
        return F.when(rest == F.concat(text, F.lit(self.turn_end + "\n")), turn)


TAGGED = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def _verbatim(text: Column, markers: Sequence[str]) -> Column:
    return text


def _escape_markers(text: Column, markers: Sequence[str]) -> Column:
    return _replace_each(
        text, {marker: _unicode_escape(marker[0]) + marker[1:] for marker in markers}
    )


def _escape_fully(text: Column, markers: Sequence[str]) -> Column:
    """Leave no character that could start a marker or an escape, which always parses back."""
    characters = [BACKSLASH] + [marker[0] for marker in markers]
    return _replace_each(
        text, {character: _unicode_escape(character) for character in characters}
    )


def escape_for_round_trip(role: Column, text: Column, template: ChatTemplate) -> Column:
    """The least escaped ``(level, role, text)`` whose rendering parses back to the same turn."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempts = []
    for level, escape in enumerate((_verbatim, _escape_markers, _escape_fully)):
        new_role = escape(role, template.role_markers)
        new_text = escape(text, template.text_markers)
        recovered = template.parse(template.render(new_role, new_text))
        fields = (
            F.lit(level).alias("level"),
            new_role.alias("role"),
            new_text.alias("text"),
        )
        attempts.append(F.when(recovered == source, F.struct(*fields)))
    return F.coalesce(
        *attempts, F.raise_error(F.lit(f"ambiguous markers in {template}"))
    )


def _compute_loss_spans(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Where the texts of the trained roles lie, found by adding up the lengths of the turns."""

    def advance(state: Column, turn: Column) -> Column:
        head = len(template.turn_start + template.role_end) + F.length(
            turn.escaped.role
        )
        start = state.position + head
        length = F.length(turn.escaped.text)
        longer = F.array_append(
            state.spans, F.struct(start.alias("start"), length.alias("length"))
        )
        return F.struct(
            (start + length + len(template.turn_end) + 1).alias("position"),
            F.when(turn.role.isin(*trained_roles), longer)
            .otherwise(state.spans)
            .alias("spans"),
        )

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    before = F.struct(F.lit(0).alias("position"), no_spans.alias("spans"))
    return F.aggregate(turns, before, advance, lambda state: state.spans)


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """The part of its conversation that a row's ``turn`` falls in."""
    return F.call_function(
        "div", F.col("turn").cast("long"), F.lit(turns_per_part)
    ).alias("part")


def split_by_conversation(
    rows: DataFrame, chosen: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``conv_id``, null included, is in the one column of ``chosen``; the others."""
    is_chosen = chosen.toDF("chosen_id"), F.col("conv_id").eqNullSafe(
        F.col("chosen_id")
    )
    return rows.join(*is_chosen, "left_semi"), rows.join(*is_chosen, "left_anti")


def with_bounded_parts(
    rows: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The four columns of turns, numbered so that no part has more than ``turns_per_part`` rows.

    Only repeated or null turn numbers can overfill a part. Such a conversation is numbered afresh
    from 0, in the same order; all others keep their numbers.
    """
    if turns_per_part < 1:
        raise InvalidInputError("turns_per_part must be at least 1")
    texts = (text_or_empty(name).alias(name) for name in ("role", "text"))
    rows = rows.select("conv_id", F.col("turn").cast("long"), *texts)
    sizes = rows.groupBy("conv_id", part_number(turns_per_part)).count()
    overfull = sizes.filter(F.col("count") > turns_per_part).select("conv_id")
    overfull = materialize(overfull, "overfull-parts")
    if overfull.isEmpty():
        return rows
    crowded, others = split_by_conversation(rows, overfull)
    order = F.asc_nulls_last("turn"), F.col("role"), F.col("text")
    return others.union(with_group_row_index(crowded, F.col("conv_id"), order, "turn"))


def format_conversations(
    rows: DataFrame,
    template: ChatTemplate = TAGGED,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Turn rows of ``(conv_id, turn, role, text)`` into training texts with a loss mask.

    A conversation continues in a new ``part`` every ``turns_per_part`` turn numbers, so that an
    endless one is spread over tasks; its parts in order make up the whole. Each result row has:

    - ``conv_id``, ``part``, ``n_turns`` and the ``formatted`` text;
    - ``loss_spans``: ``start`` (from 0) and ``length`` in code points of each trained role's text;
    - ``n_escaped``: how many turns needed escaping;
    - ``round_trip``: whether parsing ``formatted`` gives exactly the source turns.

    A null role or text is empty. Null turns come last, in a part numbered null; equal turns are
    ordered by role and text, and repeated rows stay. Rows without a ``conv_id`` form one
    conversation. If ties would overfill a part, the conversation is cut every ``turns_per_part``
    rows instead. Texts are never cut, other columns are ignored, and no rows give no rows.
    """
    bounded = with_bounded_parts(rows, turns_per_part)
    return format_parts(bounded, template, trained_roles, turns_per_part)


def format_parts(
    rows: DataFrame,
    template: ChatTemplate = TAGGED,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``format_conversations`` for rows that come from ``with_bounded_parts``."""
    attempt = escape_for_round_trip(F.col("role"), F.col("text"), template)
    sortable = F.struct("turn", "role", attempt.alias("escaped"), "text")
    escaped = rows.select(
        "conv_id", part_number(turns_per_part), F.inline(F.array(sortable))
    )
    # A text that needed no escaping crosses the network once.
    changed = F.when(F.col("escaped.level") > 0, F.col("escaped")).alias("escaped")
    gathered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", changed)))
    parts = escaped.groupBy("conv_id", "part").agg(
        F.transform(gathered, _restore_escaped_field).alias("turns")
    )

    turns = F.col("turns")
    rendered = F.transform(
        turns, lambda one: template.render(one.escaped.role, one.escaped.text)
    )
    source = F.transform(turns, lambda one: one.dropFields("turn", "escaped"))
    return parts.withColumn("formatted", F.array_join(rendered, "")).select(
        "conv_id",
        "part",
        F.size(turns).cast("long").alias("n_turns"),
        "formatted",
        _compute_loss_spans(turns, template, trained_roles).alias("loss_spans"),
        F.size(F.filter(turns, lambda one: one.escaped.level > 0))
        .cast("long")
        .alias("n_escaped"),
        template.parse(F.col("formatted")).eqNullSafe(source).alias("round_trip"),
    )


def _restore_escaped_field(turn: Column) -> Column:
    verbatim = F.struct(
        F.lit(0).alias("level"), turn.role.alias("role"), turn.text.alias("text")
    )
    return turn.withField("escaped", F.coalesce(turn.escaped, verbatim))


def extract_masked_texts(
    formatted: Column, spans: Column, template: ChatTemplate = TAGGED
) -> Column:
    """The unescaped texts under a loss mask, in order."""
    return F.transform(
        spans,
        lambda span: template.unescape(
            F.substr(formatted, span.start + 1, span.length)
        ),
    )
