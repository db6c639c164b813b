"""Rebuilding conversations from messages that quote each other.

Lines that start with '>' are quotations; the number of marks is their level. The passage of each
level is normalised and hashed. A message answers the one whose own text it quotes at level 1,
preferably one whose own quotations also match the deeper levels. Where only a part is quoted, lines
and sentences are compared, and the text that holds most of the quotation is the one answered.
Following these links orders each conversation, and the messages keep only their own text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.storage.store import checkpoint_root

#: Quotation levels compared, the answered message's own text being the first.
LEVELS = 3
#: Share of a quotation's lines and sentences, by length, that the answered message has to hold.
COVERED = 0.5

_MARKS = r"^\s*((?:>\s?)+)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", ""))


def _passage(level: int) -> Column:
    lines = F.filter("lines", lambda line: line.level == level)
    return F.array_join(F.transform(lines, lambda line: line.body), "\n")


def _hash(passage: Column) -> Column:
    """Hash of a passage regardless of letter case and white space; null if it has no text."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def _pieces(passage: Column) -> Column:
    """The passage's lines, and its sentences however they are wrapped, as hashes that end in 16 bits of length."""
    paragraphs = F.transform(F.split(passage, r"\n\s*\n"), lambda paragraph: F.regexp_replace(paragraph, r"\s+", " "))
    sentences = F.flatten(F.transform(paragraphs, lambda paragraph: F.split(paragraph, r"(?<=[.!?]) ")))
    plain = F.transform(F.concat(F.split(passage, "\n"), sentences), lambda piece: F.trim(F.regexp_replace(F.lower(piece), r"\s+", " ")))
    packed = F.transform(F.filter(plain, lambda piece: piece != ""), lambda piece: F.shiftleft(F.xxhash64(piece), 16).bitwiseOR(F.least(F.length(piece), F.lit(65535)).cast("bigint")))
    return F.array_distinct(packed)


def _length(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0).cast("bigint"), lambda total, piece: total + piece.bitwiseAND(F.lit(65535)))


def parse_quotations(messages: DataFrame) -> DataFrame:
    """Each message's own text, hashes of it (h0) and of the passage quoted at each level (h1, h2, ...),
    and the pieces of its own text and of what it quotes at level 1."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("body"), line.alias("line")))
    split = messages.withColumn("lines", lines)
    own = F.array_join(F.transform(F.filter("lines", lambda line: line.level == 0), lambda line: line.line), "\n")
    return split.select("conv_id", "message_id", "role", own.alias("text"), _hash(own).alias("h0"), *(_hash(_passage(k)).alias(f"h{k}") for k in range(1, LEVELS + 1)), _pieces(own).alias("own_pieces"), _pieces(_passage(1)).alias("quoted_pieces"))


def _quoted_texts(parsed: DataFrame) -> DataFrame:
    """message_id and the hash of the text it quotes at level 1, whole or in part (_quoted).

    A text that holds enough of a quotation holds one of its rarest pieces, if these make up more
    than the rest may lack; so common pieces need not be looked up. Equal texts count once, and so
    do quotations that have the same pieces in common with other texts: a line that very many
    replies quote is looked up once for all of them.
    """
    texts = parsed.where("h0 IS NOT NULL").groupBy(F.col("conv_id").alias("_conv"), F.col("h0").alias("_text")).agg(F.min("message_id").alias("_first"), F.max("message_id").alias("_last"), F.array_distinct(F.flatten(F.collect_set("own_pieces"))).alias("_pieces")).checkpoint()
    same_scope, other = F.col("conv_id").eqNullSafe(F.col("_conv")), (F.col("_first") != F.col("message_id")) | (F.col("_last") != F.col("message_id"))
    replies = parsed.where("h1 IS NOT NULL").select("conv_id", "message_id", "h1", "quoted_pieces")
    known = replies.join(texts.drop("_pieces"), same_scope & (F.col("h1") == F.col("_text")) & other, "left").select("conv_id", "message_id", "quoted_pieces", "_text").checkpoint()
    partial = known.where("_text IS NULL").drop("_text")

    held = texts.select("_conv", "_text", F.explode("_pieces").alias("_piece"))
    holders = held.groupBy("_conv", "_piece").agg(F.count(F.lit(1)).alias("holders"))
    pieces = partial.select("conv_id", "message_id", _length("quoted_pieces").alias("total"), F.explode("quoted_pieces").alias("piece"))
    counted = pieces.join(holders, same_scope & (F.col("piece") == F.col("_piece"))).select("conv_id", "message_id", "total", "piece", "holders")
    quotations = counted.groupBy("conv_id", "message_id", "total").agg(F.array_sort(F.collect_list(F.struct("holders", "piece"))).piece.alias("known"))
    quotations = quotations.where(_length(F.col("known")) >= COVERED * F.col("total")).withColumn("quotation", F.xxhash64("conv_id", "known")).checkpoint()

    distinct = quotations.select("conv_id", "quotation", "known").dropDuplicates(["quotation"])
    ranked = distinct.select("conv_id", "quotation", _length(F.col("known")).alias("length"), F.posexplode("known").alias("place", "piece"))
    rarer = Window.partitionBy("quotation").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("piece").bitwiseAND(F.lit(65535))).over(rarer), F.lit(0))
    rare = ranked.withColumn("before", before).where(F.col("before") <= (1 - COVERED) * F.col("length"))
    met = rare.join(held, same_scope & (F.col("piece") == F.col("_piece"))).select(F.col("quotation").alias("_quotation"), F.col("_text").alias("_met")).distinct()

    pairs = distinct.join(met, F.col("quotation") == F.col("_quotation")).join(texts, same_scope & (F.col("_met") == F.col("_text")))
    covered = pairs.select("_quotation", "_first", "_last", "_text", _length(F.array_intersect("known", "_pieces")).alias("covered"), _length(F.col("_pieces")).alias("size"))
    # Of texts that hold equally much, the shortest is quoted most fully. The second serves replies that are the first themselves.
    fullest = Window.partitionBy("_quotation").orderBy(F.desc("covered"), "size", "_first", "_text")
    best = covered.withColumn("rank", F.row_number().over(fullest)).where("rank <= 2")
    answers = quotations.join(best, F.col("quotation") == F.col("_quotation")).where(other & (F.col("covered") >= COVERED * F.col("total")))
    chosen = answers.groupBy("message_id").agg(F.min(F.struct("rank", "_text")).alias("best"))
    return known.where("_text IS NOT NULL").select("message_id", F.col("_text").alias("_quoted")).union(chosen.select("message_id", "best._text"))


def link_quotations(parsed: DataFrame) -> DataFrame:
    """message_id and parent_id of every message; null where it quotes no other message.

    Of several messages that match equally well the one with the smallest id is taken, so very
    common texts don't multiply links.
    """
    own, quoted = F.xxhash64(*(f"h{k}" for k in range(LEVELS))), F.xxhash64("_quoted", *(f"h{k}" for k in range(2, LEVELS + 1)))
    originals = parsed.where("h0 IS NOT NULL").select(F.col("conv_id").alias("_conv"), F.col("h0").alias("_own"), own.alias("_chain"), F.col("message_id").alias("_id"))
    exact = originals.groupBy("_conv", "_chain").agg(F.min("_id").alias("exact"))
    close = originals.groupBy("_conv", "_own").agg(F.min("_id").alias("close"))
    texts = _quoted_texts(parsed).withColumnRenamed("message_id", "_reply")
    replies = parsed.join(texts, F.col("message_id") == F.col("_reply")).select("conv_id", "message_id", "_quoted", quoted.alias("chain"))
    found = (
        replies.join(exact, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chain") == F.col("_chain")), "left")
        .drop("_conv", "_chain")
        .join(close, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_quoted") == F.col("_own")), "left")
    )
    parent = F.coalesce("exact", "close")
    links = found.select(F.col("message_id").alias("_reply"), F.when(parent != F.col("message_id"), parent).alias("parent_id"))
    return parsed.select("message_id").join(links, F.col("message_id") == F.col("_reply"), "left").select("message_id", "parent_id")


def reply_order(links: DataFrame) -> DataFrame:
    """message_id, parent_id, first_id (the start of its conversation) and depth below it.

    Each step doubles the distance looked back. Messages that quote each other in a circle, and
    what follows from them, lose their links and start conversations of their own.
    """
    found = links.where("parent_id IS NULL").select("message_id", "parent_id", F.col("message_id").alias("first_id"), F.lit(0).alias("depth"), F.lit(True).alias("whole")).checkpoint()
    # Messages whose conversation's start is not reached yet.
    open_ = links.where("parent_id IS NOT NULL").select("message_id", "parent_id", F.col("parent_id").alias("first_id"), F.lit(1).alias("depth"), F.lit(False).alias("whole")).checkpoint()
    for _ in range(math.ceil(math.log2(open_.count() + 2)) + 1):
        back = found.union(open_).select(F.col("message_id").alias("_id"), F.col("first_id").alias("_first"), F.col("depth").alias("_depth"), F.col("whole").alias("_whole"))
        further = F.least(F.col("depth") + F.col("_depth"), F.lit(1 << 29))
        stepped = open_.join(back, F.col("first_id") == F.col("_id")).select("message_id", "parent_id", F.col("_first").alias("first_id"), further.alias("depth"), F.col("_whole").alias("whole")).checkpoint()
        found, open_ = found.union(stepped.where("whole")), stepped.where("NOT whole")
        if not open_.limit(1).count():
            break
    circling = open_.select("message_id", F.lit(None).cast(links.schema["message_id"].dataType).alias("parent_id"), F.col("message_id").alias("first_id"), F.lit(0).alias("depth"), "whole")
    return found.union(circling).drop("whole")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Order messages (conv_id, message_id, role, text) by who answers whom, without quotations.

    Returns conv_id, first_id, depth, message_id, parent_id, role and text; sorted by first_id,
    depth and message_id, every answer follows what it answers. Quotations are linked within a
    conv_id (a subject, list or mailbox; null where that is unknown). Of rows that
    repeat a message_id the smallest counts. Null texts are
    empty; messages that quote nothing known start a conversation.
    """
    checkpoint_root(messages.sparkSession)
    first = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min(F.struct("conv_id", "role", "text")).alias("row"))
    parsed = parse_quotations(first.select("message_id", "row.*")).checkpoint()
    order = reply_order(link_quotations(parsed)).withColumnRenamed("message_id", "_id")
    return parsed.join(order, F.col("message_id") == F.col("_id")).select("conv_id", "first_id", "depth", "message_id", "parent_id", "role", "text")
