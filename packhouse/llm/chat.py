"""Format conversations as token-limited training windows using only Spark SQL functions.

The window format is ``<s>[SYS]rules[/SYS][INST]question[/INST][ANSWER]answer</s>``, and any other role is rendered as
``[ROLE]name[/ROLE]text[/TURN]``. Markers inside a text are escaped by inserting a backslash after the opening
bracket, even if backslashes are already present, so every text round-trips exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.llm.array_functions import let, running
from packhouse.llm.frames import column, text_or_empty

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_START = "<s>"
_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_TURN_CLOSE = "[/TURN]"
_MARKER_TAIL = r"\\*+/?(?:s>|(?:SYS|INST|ANSWER|ROLE|TURN)\])"
_TURN = r"(?s)(?:\[(SYS|INST|ANSWER)\]|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/(?:SYS|INST|TURN)\]|</s>)"

_MARKER_TOKENS = 2
# Conservative token estimate: up to two ASCII letters, or any other non-space character, count as one token.
# For Latin-script prose, this overestimates by about 20% compared with a 32,000-token vocabulary.
_APPROX_TOKEN = "[A-Za-z]{1,2}|[^ ]"
# Prefix sums are computed in chunks of this many turn numbers to spread very long conversations across tasks.
_TURNS_PER_CHUNK = 1_024
# Null or duplicate turn numbers can skew a chunk. Split the top N chunks by role and a text prefix of this length.
_CROWDED_STRETCHES, _SORTING_CHARS = 10_000, 3


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a whole window and for the history it repeats from preceding turns."""

    max_tokens: int = 2_048
    history_tokens: int = 512


def escape(text: Column) -> Column:
    """Escape chat template markers in a text."""
    return F.regexp_replace(text, rf"([<\[])(?={_MARKER_TAIL})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_MARKER_TAIL})", "$1")


def format_chats(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return one row per training window. Each turn appears as a new turn in exactly one window.

    Each row has the conversation id, ``position`` (the token offset of its first new turn), ``text`` and ``n_tokens``.
    The first ``n_repeated`` of its ``n_turns`` turns are context: the conversation's first system turn if it came
    earlier, and as many recent turns as fit. ``loss_spans`` holds the zero-based code point offsets of assistant texts
    in new turns only, so no answer is trained on twice. Turns are never truncated: a window is ``over_budget`` only if
    one turn plus the system turn exceeds the budget. ``is_whole`` marks a conversation's only window.
    ``tokens_col`` may provide exact token counts for the texts; otherwise they are estimated.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and null ids form one conversation. Other columns are ignored, and empty
    input produces no windows.
    """
    text = text_or_empty(text_col)
    turn_number = column(turn_col)
    estimate = F.regexp_count(text, F.lit(_APPROX_TOKEN))
    tokens = (
        estimate
        if tokens_col is None
        else F.greatest(F.coalesce(column(tokens_col), estimate), F.lit(0))
    )
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        text_or_empty(role_col).alias("role"),
        text.alias("text"),
        (tokens.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    # Wrap the keys in structs to make joins on them null-safe.
    chat = F.struct(column(id_col).alias("id"))
    chunk = F.struct(F.floor(turn_number / _TURNS_PER_CHUNK).alias("number"))
    rows = turns.select(chat.alias("chat"), chunk.alias("stretch"), turn.alias("turn"))
    windows = _with_context(
        _spans_with_history(_with_prefix_sums(_split_oversized_chunks(rows)), budget),
        budget,
    )
    return _render_windows(windows, budget).withColumnRenamed("id", id_col)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of turns with ``role`` and ``text`` fields."""
    roles = F.create_map(
        *(
            F.lit(part)
            for role, (open_tag, _) in _MARKERS.items()
            for part in (open_tag[1:-1], role)
        )
    )

    def parse_turn(rendered: Column) -> Column:
        marker, name, content = (
            F.regexp_extract(rendered, _TURN, group) for group in (1, 2, 3)
        )
        return F.struct(
            F.coalesce(roles[marker], unescape(name)).alias("role"),
            unescape(content).alias("text"),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), 0), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])),
    )


def digest_conversations(windows: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Reconstruct and hash each conversation to verify that formatting dropped or duplicated nothing.

    ``turns_sha256`` hashes the role and text of its ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` code points covered by its loss masks. Partial hashes cannot be merged, so unlike
    `format_chats`, this collects the full text of a multi-window conversation into a single row.
    """

    def compute_digests(lines: Column, loss_text: Column) -> Column:
        n_chars = F.length(loss_text).cast("long").alias("loss_chars")
        return F.struct(
            F.sha2(lines, 256).alias("turns_sha256"),
            n_chars,
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    targets = F.array_join(extract_targets(F.col("text"), F.col("loss_spans")), "")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = windows.withColumns({"turns": new_turns, "targets": targets}).withColumn(
        "lines", F.array_join(lines, "")
    )
    is_whole = F.col("is_whole")
    conversations = parsed.groupBy(id_col).agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        F.max(
            F.when(is_whole, compute_digests(F.col("lines"), F.col("targets")))
        ).alias("digests"),
        F.sort_array(
            F.collect_list(F.when(~is_whole, F.struct("position", "lines", "targets")))
        ).alias("parts"),
    )
    multi_window_digests = compute_digests(
        F.array_join("parts.lines", ""), F.array_join("parts.targets", "")
    )
    with_digests = conversations.withColumn(
        "digests", F.coalesce("digests", multi_window_digests)
    )
    return with_digests.select(
        id_col, "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def _split_oversized_chunks(rows: DataFrame) -> DataFrame:
    """Split chunks with more than ``_TURNS_PER_CHUNK`` turns to reduce skew. Turn order and results are unchanged."""
    keyed = rows.withColumn("key", F.xxhash64("chat", "stretch"))
    oversized = keyed.groupBy("key").count().filter(F.col("count") > _TURNS_PER_CHUNK)
    hot_keys = F.broadcast(
        oversized.orderBy(F.desc("count"), "key").limit(_CROWDED_STRETCHES)
    )
    split_key = F.struct(
        "turn.number",
        "turn.role",
        F.left("turn.text", F.lit(_SORTING_CHARS)).alias("opening"),
    )
    chunk = F.struct(
        "stretch.number", F.when(F.isnotnull("count"), split_key).alias("part")
    )
    return keyed.join(hot_keys, "key", "left").select(
        "chat", chunk.alias("stretch"), "turn"
    )


def _with_prefix_sums(rows: DataFrame) -> DataFrame:
    """Add each turn's cumulative token count ``end``, and the conversation's ``total`` and first ``system`` turn."""
    tokens = F.col("turn.tokens")
    by_chat = Window.partitionBy("chat")
    chunk_order = by_chat.orderBy(F.asc_nulls_last("stretch.number"), "stretch.part")
    chunks = rows.groupBy("chat", "stretch").agg(
        F.sum(tokens).alias("tokens"),
        F.min(F.when(F.col("turn.role") == SYSTEM, F.col("turn"))).alias("system"),
    )
    chunks = chunks.select(
        "chat",
        "stretch",
        (F.sum("tokens").over(chunk_order) - F.col("tokens")).alias("before"),
        F.sum("tokens").over(by_chat).alias("total"),
        F.min("system").over(by_chat).alias("system"),
        (F.count("*").over(by_chat) > 1).alias("is_split"),
    )
    cumulative = (
        Window.partitionBy("chat", "stretch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.join(chunks.hint("merge"), ["chat", "stretch"])
    return joined.withColumn("end", F.col("before") + F.sum(tokens).over(cumulative))


def _spans_with_history(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Build spans with the previous span's last turns as history. Only multi-chunk conversations shuffle again."""
    tail = F.filter(
        "new", lambda item: item["start"] >= F.col("end") - budget.history_tokens
    )
    span_order = Window.partitionBy("chat", "stretch").orderBy("span")
    single_chunk_spans = _build_spans(
        turns.filter("NOT is_split"), budget, "chat", "stretch"
    )
    multi_chunk_spans = _build_spans(turns.filter("is_split"), budget, "chat")
    tails = multi_chunk_spans.select(
        "chat", F.col("end").alias("position"), tail.alias("history")
    )
    return (
        single_chunk_spans.withColumn("history", F.lag(tail).over(span_order))
        .drop("stretch")
        .unionByName(
            multi_chunk_spans.join(tails.hint("merge"), ["chat", "position"], "left")
        )
    )


def _build_spans(turns: DataFrame, budget: TokenBudget, *keys: str) -> DataFrame:
    """Group turns into spans, each holding the new turns of one window.

    A conversation that exceeds the budget is divided into strides that reserve space for the system turn and history.
    A turn is assigned to the stride it ends in, and may start in the space reserved for history. A turn that starts
    even earlier gets its own span. Strides use even span numbers, and these single-turn spans the odd ones in between.
    """
    end = F.col("end")
    start = F.col("end") - F.col("turn.tokens")
    capacity = F.greatest(
        budget.max_tokens - 1 - F.coalesce("system.tokens", F.lit(0)), F.lit(1)
    )
    stride = F.greatest(capacity - budget.history_tokens, F.ceil(capacity / 2))
    last_stride = F.floor((end - 1) / stride)
    span = (
        F.when(F.col("total") < budget.max_tokens, 0)
        .when(start >= (last_stride + 1) * stride - capacity, 2 * last_stride)
        .otherwise(2 * F.floor(start / stride) + 1)
    )
    return turns.groupBy(*keys, span.alias("span")).agg(
        F.min(start).alias("position"),
        F.max(end).alias("end"),
        (F.sum("turn.tokens") == F.max("total")).alias("is_whole"),
        F.first("system").alias("system"),
        F.sort_array(F.collect_list(F.struct(start.alias("start"), "turn"))).alias(
            "new"
        ),
    )


def _with_context(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    """Select each span's context turns: the system turn and as much history as fits the budget."""
    system = F.when(F.col("system") < F.col("new")[0]["turn"], F.col("system"))
    min_start = F.col("end") - (
        budget.max_tokens - 1 - F.coalesce(system["tokens"], F.lit(0))
    )
    history = F.filter(
        "history",
        lambda item: (item["start"] >= min_start) & ~item["turn"].eqNullSafe(system),
    )
    context = F.array_compact(
        F.concat(F.array(system), F.coalesce(history["turn"], F.array()))
    )
    return spans.select(
        "chat.id",
        "position",
        "is_whole",
        context.alias("repeated"),
        F.col("new.turn").alias("new"),
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        role, text = turn["role"], escape(turn["text"])
        role_cases = [
            F.when(role == name, F.concat(F.lit(a), text, F.lit(b)))
            for name, (a, b) in _MARKERS.items()
        ]
        fallback = F.concat(
            F.lit(_ROLE_OPEN),
            escape(role),
            F.lit(_ROLE_CLOSE),
            text,
            F.lit(_TURN_CLOSE),
        )
        return F.coalesce(*role_cases, fallback)

    def build_loss_spans(end_offsets: Column) -> Column:
        open_tag, close_tag = _MARKERS[ASSISTANT]

        def build_loss_span(turn: Column, i: Column) -> Column:
            start = (
                len(_START)
                + F.coalesce(F.get(end_offsets, i - 1), F.lit(0))
                + len(open_tag)
            )
            span = F.struct(
                start.alias("start"),
                (len(_START) + end_offsets[i] - len(close_tag)).alias("end"),
            )
            return F.when(
                (turn["role"] == ASSISTANT) & (i >= F.col("n_repeated")), span
            )

        return F.array_compact(F.transform("turns", build_loss_span))

    turns = F.concat("repeated", "new")
    parts = windows.select(
        "id",
        "position",
        "is_whole",
        F.size("repeated").alias("n_repeated"),
        turns.alias("turns"),
    )
    parts = parts.withColumn("parts", F.transform("turns", render_turn))
    end_offsets = running(
        F.transform("parts", lambda part: F.length(part)), lambda acc, x: acc + x
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(1).cast("long"), lambda acc, x: acc + x
    )
    return parts.select(
        "id",
        "position",
        F.concat(F.lit(_START), F.array_join("parts", "")).alias("text"),
        let(end_offsets, build_loss_spans).alias("loss_spans"),
        F.size("turns").alias("n_turns"),
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
        "is_whole",
    )
