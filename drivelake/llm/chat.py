r"""Format reply trees as training texts with loss masks, using only built-in DataFrame functions.

A turn is serialized as ``### role: text</turn>`` followed by a newline. Roles and texts are escaped by
inserting a backslash after the first character of every delimiter and doubling existing backslashes. This
prevents message content from injecting a turn, and lets :func:`parse_turns` recover the original exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from drivelake.llm.documents import let
from drivelake.llm.reply_trees import select_best_branches

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

_PAGE_CHARS = 2048
_TEXT_ESCAPE_PATTERN = r"\\|#(?=##)|<(?=/turn>)"
_ROLE_ESCAPE_PATTERN = rf"{_TEXT_ESCAPE_PATTERN}|:(?= )"


def _escape(column_name: str, pattern: str) -> Column:
    return regexp_replace(coalesce(column_name, lit("")), pattern, r"$0\\")


def unescape(escaped: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return regexp_replace(escaped, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return let(
            fields,
            lambda parts: struct(
                unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            floor(span[field] / _PAGE_CHARS).cast("int") for field in ("start", "stop")
        )
        page_text = concat_ws(
            "", F.slice(pages, first_page + 1, last_page - first_page + 1)
        )
        return unescape(
            substring(
                page_text, span["start"] % _PAGE_CHARS + 1, span["stop"] - span["start"]
            )
        )

    # substring scans from the start of the string, so split long conversations into fixed-size pages first.
    pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        pages,
        lambda bound_pages: transform(
            loss_spans, lambda span: extract_span(span, bound_pages)
        ),
    )


def format_conversations(
    messages_df: DataFrame,
    max_branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    texts: DataFrame | None = None,
) -> DataFrame:
    """Format the top ``max_branches`` branches of each conversation, as chosen by :func:`select_best_branches`.

    Returns one row per branch with ``conv_id``, ``branch``, ``score``, ``n_turns``, the ``formatted`` text and
    ``loss_spans``: the code point ranges (zero-based, ``stop`` exclusive) of messages from ``trained_roles``.
    A null role or text is written as an empty string, and an empty text has an empty span. Each branch is
    collected into a single value, so it must fit in a task's memory.
    """
    branch_keys = ["conv_id", "branch"]
    turn_text = concat(
        lit(TURN_START),
        _escape("role", _ROLE_ESCAPE_PATTERN),
        lit(ROLE_END),
        "said",
        lit(TURN_END),
    )
    stop = (
        F.sum(length("written")).over(Window.partitionBy(*branch_keys).orderBy("turn"))
        - len(TURN_END)
    ).cast("int")
    span = struct((col("stop") - length("said")).alias("start"), "stop")
    return (
        select_best_branches(messages_df, max_branches, texts)
        .withColumn("said", _escape("text", _TEXT_ESCAPE_PATTERN))
        .withColumn("written", turn_text)
        .withColumn("stop", stop)
        .withColumn("span", when(col("role").isin(list(trained_roles)), span))
        .groupBy(*branch_keys)
        .agg(
            F.max("score").alias("score"),
            expr("sort_array(collect_list(struct(turn, written, span))) AS turns"),
        )
        .select(
            *branch_keys,
            "score",
            size("turns").cast("long").alias("n_turns"),
            concat_ws("", "turns.written").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
