"""Reconstruct conversations from email or forum messages by matching quoted text.

A quote that matches the full text of exactly one earlier message resolves directly to it. Every other quote level is
split into sentences, which are robust to trimming and rewrapping. Their hashes are joined with the hashes of unquoted
text to find each message's parent. Texts are scanned twice, and attributed quotes are never shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    nullif,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.documents import NULL_ID_SENTINEL
from tablewright.llm.quotations import strip_quoted_parts, passages, split_message_parts
from tablewright.operators.joins import broadcast_if_small, lookup_join
from tablewright.runtime import materialize, scratch_folder, materialize_as_parquet

MAX_TURNS = 1_000


def build_conversations(
    messages_df: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Group ``channel``, ``message_id``, ``role`` and ``text`` rows into conversations with quotes removed.

    Ids must increase over time within a channel, and quotes are matched within that channel. A message's outermost
    recognized quote, and each sentence in it, yields up to three candidate parents: the first message containing it,
    the latest earlier one, and the latest one that also quotes the nested quotes. The candidate covering the most
    quoted text becomes the parent. Ties are broken by matching nested quotes, then by being quoted in full, then by
    recency. The first reply continues a conversation and any other reply starts a new one, so each message appears
    exactly once. A message with no recognized quote also starts a conversation.

    A block of lines starting with ``>`` is removed if it follows an attribution line or if any of it appears in an
    earlier message. Other such lines, as in code or a shell session, are treated as original text and preserved.

    Output rows have ``channel``, ``conversation_id`` (the first message), ``part``, ``n_turns``, ``messages`` (each with
    ``message_id``, ``reply_to``, ``role`` and ``content``) and ``text`` in ChatML. Conversations are split into parts
    of at most ``max_turns``. Identical rows are deduplicated, null channels form one channel, a null id sorts last,
    a null role defaults to ``user`` and null text is treated as empty. Other columns are ignored.
    """
    message_id = coalesce(col("message_id").cast("long"), lit(NULL_ID_SENTINEL))
    message_key = struct(
        "channel", message_id.alias("number"), xxhash64("role", "text").alias("variant")
    )
    keyed_df = messages_df.select(
        message_key.alias("message"),
        coalesce("role", lit("user")).alias("role"),
        "text",
    )
    with scratch_folder(messages_df.sparkSession, "conversations") as scratch_dir:
        hashed_df = materialize_as_parquet(
            keyed_df.select("message", passages("text").alias("passages")), scratch_dir
        )
        replies_df = materialize_as_parquet(
            _resolve_reply_parents(hashed_df, scratch_dir), scratch_dir
        )
        threaded_df = materialize(
            replies_df.join(_assign_turns(replies_df, scratch_dir), "message", "left")
        )

    turns_df = keyed_df.select(
        "message", "role", split_message_parts("text").alias("parts")
    )
    turns_df = turns_df.dropDuplicates(["message"]).join(threaded_df, "message", "left")
    turns_df = turns_df.withColumn("content", strip_quoted_parts("parts", "recognised"))
    turns_df = turns_df.withColumns(
        {"first": coalesce("first", "message"), "turn": coalesce("turn", lit(0))}
    )
    entry = struct(
        _message_id("message").alias("message_id"),
        _message_id("parent").alias("reply_to"),
        "role",
        "content",
    )
    parts_df = turns_df.groupBy(
        "first", floor(col("turn") / max_turns).alias("part")
    ).agg(
        sort_array(collect_list(struct("turn", entry.alias("entry"))))["entry"].alias(
            "messages"
        )
    )
    return parts_df.select(
        "first.channel",
        _message_id("first").alias("conversation_id"),
        "part",
        size("messages").alias("n_turns"),
        "messages",
        format_chatml("messages").alias("text"),
    )


def format_chatml(messages: Column | str) -> Column:
    """Format messages as ChatML, escaping turn markers inside a message so that it cannot inject another turn."""

    def format_turn(message: Column) -> Column:
        body = concat_ws("\n", message["role"], message["content"])
        escaped = regexp_replace(body, r"<\|(im_start|im_end)\|>", "< |$1| >")
        return concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))

    return array_join(transform(messages, format_turn), "")


def _message_id(key_col: str) -> Column:
    return nullif(col(key_col)["number"], lit(NULL_ID_SENTINEL))


def _resolve_reply_parents(hashed_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the ``parent`` of each ``message`` that has one, and the hashes of its ``recognised`` unattributed passages.

    This avoids joining a quote with every message that contains the passage.
    """
    resolved_df, unresolved_df = _resolve_full_message_quotes(hashed_df, scratch_dir)
    lookup_keys_df = broadcast_if_small(
        materialize_as_parquet(unresolved_df.select("passage").distinct(), scratch_dir)
    )
    unquoted_df = (
        _explode_passages(hashed_df, "one.depth = 0")
        .join(lookup_keys_df, "passage", "semi")
        .select("passage", "message")
    )
    origins_df = materialize_as_parquet(_find_passage_origins(unquoted_df), scratch_dir)
    quotes_df = materialize_as_parquet(
        _aggregate_quotations(
            unresolved_df.join(origins_df, "passage", "left").unionByName(resolved_df)
        ),
        scratch_dir,
    )
    trails_df = quotes_df.select("message", "trail")

    duplicates_df = unquoted_df.join(
        broadcast_if_small(origins_df.where("repeated").select("passage")),
        "passage",
        "semi",
    )
    sources_df = _add_context_keys(
        duplicates_df.join(trails_df, "message", "left"), "trail"
    )
    queries_df = _add_context_keys(
        quotes_df.select("message", "nested", explode("repeated").alias("passage")),
        "nested",
    )
    latest_df = (
        _find_latest_sources(sources_df, queries_df)
        .groupBy("message")
        .agg(collect_set("parent").alias("latest"))
    )
    candidates_df = quotes_df.where("depth IS NOT NULL").join(
        latest_df, "message", "left"
    )
    candidates = array_union("origins", coalesce("latest", array())).alias("candidates")
    candidates_df = materialize_as_parquet(
        candidates_df.select("message", "depth", "nested", "recognised", candidates),
        scratch_dir,
    )
    unambiguous_df = candidates_df.where("size(candidates) = 1").selectExpr(
        "message", "recognised", "candidates[0] AS parent"
    )
    return unambiguous_df.union(
        _select_best_parents(
            candidates_df.where("size(candidates) > 1"), hashed_df, trails_df
        )
    )


def _explode_passages(hashed_df: DataFrame, condition: str) -> DataFrame:
    """Explode the passages matching ``condition`` and add a channel-scoped ``passage`` key.

    The SQL condition can refer to the passage as ``one`` and to its index as ``place``.
    """
    exploded_df = hashed_df.selectExpr(
        "message", f"inline(filter(passages, (one, place) -> {condition}))"
    )
    return exploded_df.withColumn("passage", xxhash64("message.channel", "hash"))


def _find_passage_origins(unquoted_df: DataFrame) -> DataFrame:
    return unquoted_df.groupBy("passage").agg(
        F.min("message").alias("origin"), (count("*") > 1).alias("repeated")
    )


def _resolve_full_message_quotes(
    hashed_df: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the attributed quote levels that fully match exactly one earlier message, and all passages of the rest."""
    is_full_text = "NOT (get(passages, place + 1).depth <=> one.depth)"
    unique_origins_df = _find_passage_origins(
        _explode_passages(hashed_df, f"one.depth = 0 AND {is_full_text}")
    ).where("NOT repeated")
    levels_df = lookup_join(
        _explode_passages(hashed_df, f"one.depth > 0 AND {is_full_text}"),
        unique_origins_df,
        ["passage"],
    )
    levels_df = materialize_as_parquet(
        levels_df.withColumn(
            "settled", expr("coalesce(origin < message, false) AND NOT bare")
        ),
        scratch_dir,
    )
    unresolved_depths_df = materialize_as_parquet(
        levels_df.where("NOT settled")
        .groupBy("message")
        .agg(collect_set("depth").alias("depths")),
        scratch_dir,
    )
    unresolved_df = _explode_passages(
        hashed_df.join(broadcast_if_small(unresolved_depths_df), "message"),
        "array_contains(depths, one.depth)",
    )
    return levels_df.where("settled").drop("settled"), materialize_as_parquet(
        unresolved_df, scratch_dir
    )


def _aggregate_quotations(quoted_df: DataFrame) -> DataFrame:
    """Aggregate quoted passages and their origins into one row per ``message``.

    ``trail`` identifies each quote level by the message that originated most of its text, so the identifier is stable
    under trimming; unmatched text is identified by its own hash. For the outermost recognized level, the row holds its
    ``depth``, its ``origins``, its passages that are ``repeated`` in other messages, and the trail ``nested`` in it.
    """
    is_earlier = expr("origin.channel <=> message.channel AND origin < message")
    quoted_df = quoted_df.withColumns(
        {
            "origin": when(is_earlier, col("origin")),
            "repeated": is_earlier & col("repeated"),
        }
    )
    origin_stats_df = quoted_df.groupBy("message", "depth", "origin").agg(
        F.sum("length").alias("length"),
        F.max("passage").alias("hash"),
        expr("collect_set(passage) FILTER (WHERE repeated) AS repeated"),
        expr(
            "collect_set(hash) FILTER (WHERE bare AND origin IS NOT NULL) AS recognised"
        ),
    )
    top_origin_expr = "max(struct(length, origin, xxhash64(origin) AS name)) FILTER (WHERE origin IS NOT NULL)"
    by_level = origin_stats_df.repartition("message").groupBy("message", "depth")
    levels_df = by_level.agg(
        coalesce(expr(top_origin_expr)["name"], F.max("hash")).alias("name"),
        collect_list("origin").alias("origins"),
        *(
            flatten(collect_list(hash_col)).alias(hash_col)
            for hash_col in ("repeated", "recognised")
        ),
    )
    sorted_levels = sort_array(
        collect_list(struct("depth", "name", "origins", "repeated", "recognised"))
    )
    messages_df = levels_df.groupBy("message").agg(sorted_levels.alias("levels"))
    return messages_df.withColumn(
        "known", expr("get(filter(levels, level -> size(level.origins) > 0), 0)")
    ).selectExpr(
        "message",
        "levels.name AS trail",
        "known.depth",
        "known.origins",
        "known.repeated",
        "flatten(levels.recognised) AS recognised",
        "filter(levels, level -> level.depth > known.depth).name AS nested",
    )


def _add_context_keys(passages_df: DataFrame, trail_col: str) -> DataFrame:
    """Generate a join ``key`` for each passage and each prefix of its trail, including the empty prefix."""
    level_ids = coalesce(trail_col, array())
    prefixes_df = passages_df.withColumn(
        "reach", explode(sequence(lit(0), size(level_ids)))
    )
    return prefixes_df.select(
        xxhash64("passage", F.slice(level_ids, 1, col("reach"))).alias("key"), "message"
    )


def _find_latest_sources(sources_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """As-of join each query to the latest earlier source message with the same ``key``, returned as ``parent``.

    Both sides are range-partitioned by key and time, so a hot key is spread across tasks. Each partition only receives
    the latest source from the preceding partitions, as a seed row.
    """
    events_df = sources_df.withColumn("author", col("message")).unionByName(
        queries_df, allowMissingColumns=True
    )
    partitioned_df = materialize(
        events_df.repartitionByRange("key", "message").withColumn(
            "slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_sources_df = partitioned_df.groupBy("key", "slice").agg(
        F.max("author").alias("author")
    )
    seeds_df = last_sources_df.withColumn(
        "author", F.max("author").over(preceding_window)
    ).where("author IS NOT NULL")
    num_partitions = max(
        partitioned_df.rdd.getNumPartitions(),
        partitioned_df.sparkSession.sparkContext.defaultParallelism,
    )
    seeded_df = partitioned_df.unionByName(
        seeds_df, allowMissingColumns=True
    ).repartitionById(num_partitions, "slice")
    # Nulls sort first, so the seed row precedes all messages and a message's query row precedes its own source row.
    event_window = Window.partitionBy("key", "slice").orderBy("message", "author")
    matched_df = seeded_df.withColumn(
        "parent",
        F.max("author").over(event_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return matched_df.where(
        "author IS NULL AND parent IS NOT NULL AND parent.channel <=> message.channel"
    )


def _select_best_parents(
    candidates_df: DataFrame, hashed_df: DataFrame, trails_df: DataFrame
) -> DataFrame:
    """Select each ``message``'s ``parent`` by scoring its ``candidates`` on all of their unquoted passages."""
    parent_hashes_df = hashed_df.selectExpr(
        "message AS parent", "filter(passages, one -> one.depth = 0).hash AS own"
    )
    pairs_df = candidates_df.select(
        "message",
        "depth",
        "nested",
        "recognised",
        explode("candidates").alias("parent"),
    )
    pairs_df = pairs_df.join(
        materialize(
            parent_hashes_df.join(trails_df.toDF("parent", "trail"), "parent", "left")
        ),
        "parent",
    )
    pairs_df = pairs_df.join(hashed_df, "message").withColumn(
        "quote", expr("filter(passages, one -> one.depth = depth)")
    )
    pairs_df = pairs_df.withColumn("shared", array_intersect("quote.hash", "own"))
    # The last passage of each level represents that level's full text.
    scored_df = pairs_df.selectExpr(
        "message",
        "recognised",
        "parent",
        """if(array_contains(shared, element_at(quote, -1).hash), 0L, aggregate(
            quote, 0L, (total, one) -> total + if(array_contains(shared, one.hash), 0L, one.length)
        )) AS unsaid""",
        """array_position(
            array_append(zip_with(nested, coalesce(trail, array()), (one, other) -> one <=> other), false), false
        ) - 1 AS agreeing""",
        "element_at(own, -1) = element_at(quote, -1).hash AS in_full",
    )
    best_parent = expr(
        "max(struct(-unsaid, agreeing, in_full, parent)).parent AS parent"
    )
    return scored_df.groupBy("message", "recognised").agg(best_parent)


def _assign_turns(replies_df: DataFrame, scratch_dir: str) -> DataFrame:
    """For each message that continues a conversation, return its ``turn`` and the conversation's ``first`` message.

    Uses pointer jumping: each message points to an ancestor and doubles that distance per pass until it reaches the root.
    """
    first_replies_df = replies_df.groupBy(col("parent").alias("first")).agg(
        F.min("message").alias("message")
    )
    active_df = materialize_as_parquet(
        first_replies_df.select("message", "first", lit(1).cast("long").alias("turn")),
        scratch_dir,
    )
    finished_dfs = []
    while not active_df.isEmpty():
        ancestors_df = functools.reduce(DataFrame.union, finished_dfs, active_df).toDF(
            "first", "further", "turns"
        )
        advanced_df = active_df.join(ancestors_df, "first", "left").selectExpr(
            "message",
            "coalesce(further, first) AS first",
            "turn + coalesce(turns, 0) AS turn",
            "turns = turn AS goes_on",
        )
        advanced_df = materialize_as_parquet(advanced_df, scratch_dir)
        finished_dfs.append(advanced_df.where("goes_on IS NOT TRUE").drop("goes_on"))
        active_df = advanced_df.where("goes_on").drop("goes_on")
    return functools.reduce(DataFrame.union, finished_dfs, active_df)
