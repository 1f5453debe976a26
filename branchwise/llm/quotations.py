"""Convert threads with quoted replies into chats with the quotes removed.

A line starting with ``>`` is quoted, and each additional marker adds a nesting level. Quoted
passages are hashed per sentence, ignoring case, whitespace and punctuation, so a quote still
matches if it was rewrapped or shortened. Joining these hashes to those of the unquoted text links
each message to the parent it quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.documents import text_or_empty
from branchwise.llm.reply_order import compute_reply_positions
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import over_slices, lag_value, row_number
from branchwise.storage import materialize

# Verbs that end an email client's quote attribution line, in English, German, French and Spanish.
ATTRIBUTION_VERBS = "wrote|writes|schrieb|a écrit|escribió"

# With (?d), only a line feed ends a line.
_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>"
_ATTRIBUTION_LINE_PATTERN = rf"(?md)^.*(?:{ATTRIBUTION_VERBS}) ?:[ \t]*+\n(?=\s*+>)"
_PASSAGE_PATTERN = r"(?md)^(>*+).*+(?:\n\1(?!>).*+)*+"
_QUOTED_LINE_PATTERN = r"(?md)^>.*+\n?"
_SENTENCE_END_PATTERN = r"[.!?]\s|\n>*+[ \t]*+\n"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]++"
_TRIM_PATTERN = r"\A\s++|(?<=\S)\s++\z"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Infer each message's parent from ``conv_id``, ``turn``, ``role`` and ``text``.

    A quoted sentence is attributed to the first message in the conversation that contains it
    unquoted, provided that message is earlier. The parent is the source of the most quoted text at
    the outermost matched level. Ties go to the later source, and the fallback is the previous
    message.

    Null text is treated as empty. Messages with a null ``conv_id`` form one conversation. A null
    ``turn`` sorts last, and ties are broken by role and text hash. No rows are dropped,
    deduplicated or truncated. Empty input gives no rows. Other columns are ignored.

    Returns:
        ``conv_id``, ``turn``, ``role``, ``text`` with quotes removed, zero-based ``position`` in
        reply order, ``reply_to`` (the parent's position), ``quote_depth``, the number of quoted
        sentences (``n_quoted``) and how many of those were matched to a source (``n_linked``).
    """
    numbered = _normalize_and_number_messages(messages)
    quote_stats = numbered.select("message_no", "opens").join(
        _quotes(numbered), "message_no", "left"
    )
    previous_no = F.when(~F.col("opens"), F.col("message_no") - 1)
    replies = materialize(
        quote_stats.withColumn(
            "parent_no", F.coalesce("source_no", previous_no)
        ).fillna(0, ["quote_depth", "n_quoted", "n_linked"])
    )
    positions = compute_reply_positions(replies)
    parents = positions.toDF("parent_no", "reply_to")
    linked = join_skewed(
        replies.join(positions, "message_no"), parents, ["parent_no"], "left"
    )
    unquoted_text = F.regexp_replace(
        F.regexp_replace("text", _QUOTED_LINE_PATTERN, ""), _TRIM_PATTERN, ""
    )
    return numbered.join(linked, "message_no").select(
        *(
            "conv_id",
            "turn",
            "role",
            unquoted_text.alias("text"),
            "position",
            "reply_to",
        ),
        *("quote_depth", "n_quoted", "n_linked"),
    )


def format_chats(linked: DataFrame, part_messages: int = 256) -> DataFrame:
    """Aggregate linked messages into one row per conversation, as an array in reply order.

    Conversations longer than ``part_messages`` are split across rows, numbered by ``part``.
    """
    message = F.struct(
        "position", "reply_to", "turn", "role", F.col("text").alias("content")
    )
    return aggregate(
        linked,
        ["conv_id", F.expr(f"position div {part_messages}").alias("part")],
        messages=F.sort_array(F.collect_list(message)),
        quote_depth=F.max("quote_depth"),
        n_quoted=F.sum("n_quoted"),
        n_linked=F.sum("n_linked"),
    )


def _normalize_and_number_messages(messages: DataFrame) -> DataFrame:
    """Normalize quote markers, remove attribution lines and number all messages in order."""
    text = F.regexp_replace(text_or_empty(), r"\r\n?", "\n")
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, _QUOTE_MARKER_PATTERN, ">"),
        _ATTRIBUTION_LINE_PATTERN,
        "",
    )
    normalized = messages.select(
        "conv_id",
        "turn",
        "role",
        F.when(F.col("text").contains(">"), cleaned_text).otherwise(text).alias("text"),
        # Identical rows can sort in any order; this tiebreaker lets them be split across slices.
        F.spark_partition_id().alias("origin"),
    ).withColumn("wording", F.xxhash64("text"))
    order = ["conv_id", F.asc_nulls_last("turn"), "role", "wording", "origin"]
    conversation_key = F.struct("conv_id")
    numbered = over_slices(
        normalized,
        [],
        order,
        message_no=row_number(),
        follows=lag_value(conversation_key),
    )
    return numbered.withColumn("opens", ~F.col("follows").eqNullSafe(conversation_key))


def _extract_sentences(messages: DataFrame, quoted: bool) -> DataFrame:
    """Return ``depth``, ``hash`` and ``weight`` for either the quoted or the unquoted sentences."""
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    depth = F.length(F.regexp_extract("passage", r"\A>*+", 0))
    normalized_text = F.regexp_replace(
        F.lower("sentence"), _NON_ALPHANUMERIC_PATTERN, ""
    )
    return (
        messages.select("conv_id", "message_no", passage.alias("passage"))
        .filter(F.col("passage").startswith(">") == quoted)
        .withColumn("depth", depth)
        .withColumn("sentence", F.explode(F.split("passage", _SENTENCE_END_PATTERN)))
        .filter(F.col("sentence").rlike(r"[\p{L}\p{N}]"))
        .withColumn("wording", normalized_text)
        .select(
            "conv_id",
            "message_no",
            "depth",
            *_hash_and_weight_columns(F.col("wording")),
        )
    )


def _hash_and_weight_columns(text: Column) -> tuple[Column, Column]:
    return F.xxhash64(text).alias("hash"), F.length(text).alias("weight")


def _quotes(messages: DataFrame) -> DataFrame:
    """Return quote statistics and the parent ``source_no``, if any, per message with quotes."""
    originals = aggregate(
        _extract_sentences(messages, quoted=False),
        ["conv_id", "hash"],
        first_no=F.min("message_no"),
    )
    quoted = _extract_sentences(
        messages.filter(F.col("text").contains(">")), quoted=True
    )
    joined = join_skewed(quoted, originals, ["conv_id", "hash"], "left")
    source = F.when(F.col("first_no") < F.col("message_no"), F.col("first_no"))
    by_source = aggregate(
        joined,
        ["message_no", "depth", source.alias("source_no")],
        sentences=F.count("*"),
        weight=F.sum("weight"),
    )
    is_matched = F.col("source_no").isNotNull()
    rank_key = F.when(is_matched, F.struct(-F.col("depth"), "weight", "source_no"))
    return aggregate(
        by_source,
        ["message_no"],
        source_no=F.max(rank_key)["source_no"],
        quote_depth=F.max("depth"),
        n_quoted=F.sum("sentences"),
        n_linked=F.sum(F.when(is_matched, F.col("sentences"))),
    )
