"""Chat examples from every participant's side of a dialogue.

For each participant the dialogue is rendered with that speaker as the
assistant and everybody else as named users; the masks mark the characters to
learn from, which are the speaker's own messages.  System turns stay what they
are in every rendering.

Every dialogue comes in parts of a bounded number of turns, so that no task
ever holds a whole one; a short dialogue is a single part.  Further parts begin
with the dialogue's first system turn and the last turns before them, as
context that no mask marks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.tables import read_table, saved
from mercata.operators.broadcast import broadcast_if_small

SYSTEM = "system"
PART_TURNS = 64
#: Turns before a part that it repeats as context.
CONTEXT_TURNS = 8
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _shares(turns: DataFrame, conversation: str, turn: str, role: str, text: str, size: int) -> DataFrame:
    """The turn numbers that more than ``size`` different messages share, and how many shares they make."""
    messages = turns.groupBy(F.col(conversation).alias("crowd_id"), F.col(turn).alias("crowd_turn")).agg(F.count_distinct(F.xxhash64(role, text)).alias("messages"))
    return messages.filter(F.col("messages") > size).select("crowd_id", "crowd_turn", F.ceil(F.col("messages") / size).alias("shares"))


def _openings(said: DataFrame) -> DataFrame:
    """The first system turn of each dialogue, for every part but the first."""
    later = broadcast_if_small(saved(said.filter("part > 0").select(F.col("conv_id").alias("later_id"), F.col("part").alias("later_part")).distinct(), files=1))
    same = F.col("conv_id").eqNullSafe(F.col("later_id"))
    system = said.filter((F.col("role") == SYSTEM) & F.col("turn").isNotNull()).join(later, same, "left_semi")
    first = system.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "said")).alias("first"))
    return first.join(later, same).select("conv_id", F.col("later_part").alias("part"), F.lit(0).cast("long").alias("share"), "first.*", F.lit(True).alias("context"))


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and ``masks`` for every participant of every dialogue.

    ``text`` joins the turns ``part * part_turns`` to ``(part + 1) * part_turns - 1``,
    behind the context of parts after the first; ``masks`` are its ``[start, end)``
    character ranges to learn from, each with its closing mark.  Every message
    is marked in one rendering; a speaker gets the parts in which they say
    something new, as the others would teach nothing.

    A turn that arrives several times alike is one turn; different messages
    under one number follow one another by role and text.  They are dealt into
    ``ceil(messages / part_turns)`` shares, which is a single one but for very
    many, and each share has its own rendering.  A turn without a number is a
    part of its own (a null ``part``).  A null role speaks as ``unknown``, a null
    text is empty.  A dialogue with only system turns has no participant and no
    rendering.  Marks inside a message or a name are spelled with a space, so
    that neither can open a turn.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.floor(F.col(turn) / part_turns).alias("part"), F.coalesce(F.col(role), F.lit("unknown")).alias("role"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    )
    crowds = broadcast_if_small(saved(_shares(turns, conversation, turn, role, text, part_turns), files=1))
    dealt = said.join(crowds, F.col("conv_id").eqNullSafe(F.col("crowd_id")) & (F.col("turn") == F.col("crowd_turn")), "left")
    message = F.xxhash64("role", "said")
    share = F.when(F.col("turn").isNull(), message).otherwise(F.pmod(message, F.coalesce("shares", F.lit(1))))
    # The last turns of a part also go to the next one.
    ahead = F.when(F.pmod("turn", F.lit(part_turns)) >= part_turns - context_turns, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    placed = dealt.select("conv_id", "part", share.alias("share"), "turn", "role", "said", F.explode(ahead).alias("ahead"))
    placed = placed.select("conv_id", (F.col("part") + F.col("ahead")).alias("part"), "share", "turn", "role", "said", (F.col("ahead") > 0).alias("context"))
    # Texts are shuffled once, here; repeated turns fall together before that.
    parts = placed.union(_openings(said)).groupBy("conv_id", "part", "share").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "said", "context"))).alias("turns"))
    speakers = F.expr(f"array_distinct(transform(filter(turns, t -> not t.context and t.role != '{SYSTEM}'), t -> t.role))")
    sides = parts.select("conv_id", "part", "turns", F.explode(speakers).alias("speaker"))
    heads = F.expr(f"""transform(turns, t -> concat('{OPEN}', case
        when t.role = speaker then 'assistant' when t.role = '{SYSTEM}' then '{SYSTEM}' else concat('user name=', translate(replace(t.role, '<|', '< |'), '\\n', ' ')) end, '\\n'))""")
    bodies = F.expr(f"transform(turns, t -> concat(t.said, '{CLOSE}'))")
    rendered = sides.withColumns({"heads": heads, "bodies": bodies})
    masks = F.expr("""aggregate(sequence(0, size(turns) - 1),
        named_struct('at', 0, 'masks', cast(array() as array<struct<start: int, end: int>>)),
        (a, i) -> named_struct(
            'at', a.at + length(heads[i]) + length(bodies[i]) + 1,
            'masks', if(turns[i].role = speaker and not turns[i].context, concat(a.masks, array(named_struct(
                'start', a.at + length(heads[i]), 'end', a.at + length(heads[i]) + length(bodies[i])))), a.masks)),
        a -> a.masks)""")
    whole = F.expr("array_join(zip_with(heads, bodies, (h, b) -> concat(h, b, '\\n')), '')")
    return rendered.select("conv_id", "speaker", "part", F.size("turns").cast("long").alias("n_turns"), whole.alias("text"), masks.alias("masks"))


def perspective_report(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return rotate_perspectives(read_table(spark, root, "conversations"))
