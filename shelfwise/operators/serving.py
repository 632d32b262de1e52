"""Serving joins: a user's history or recommendations joined to the catalog.

All joins here are equi-joins on ``book_id`` or ``user_id``. The catalog side is
broadcast by Catalyst when its measured size is under the broadcast threshold and
sort-merge joined otherwise; a hot book on the rating side is split by AQE's skew
join handling. A book missing from the catalog keeps its row with null details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.topk import top_items_per_user

# The rating the saved-list page shows for every entry, whatever the file holds.
SAVED_LIST_RATING = 5


def known_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose user_id occurs in the user table (a null id never matches)."""
    return rows.join(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                     "user_id", "left_semi")


def with_covers(rows: DataFrame, book: DataFrame) -> DataFrame:
    """Add the title and image of each row's book."""
    return rows.join(book.select("book_id", "title", "image"), "book_id", "left")


def user_history(rating: DataFrame, book: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating of a known user with the book's title and cover."""
    rows = known_users(rating.select(F.col("id").alias("rating_id"), "user_id", "book_id",
                                     "rating"), users)
    return with_covers(rows, book).select("rating_id", "user_id", "book_id", "rating",
                                          "title", "image")


def stored_recs_enriched(pred: DataFrame, book: DataFrame, users: DataFrame) -> DataFrame:
    """Every stored prediction of a known user with title and cover, no order, no limit."""
    rows = known_users(pred.select(F.col("id").alias("pred_id"), "user_id", "book_id", "rating"),
                       users)
    return with_covers(rows, book).select("pred_id", "user_id", "book_id", "rating",
                                          "title", "image")


def ranked_recs_enriched(flat: DataFrame, book: DataFrame, users: DataFrame) -> DataFrame:
    """Saved ranked lists (user_id, rank, book_id, rating) of known users, ranks kept."""
    rows = known_users(flat.select("user_id", "rank", "book_id", "rating"), users)
    return with_covers(rows, book).select("user_id", "rank", "book_id", "rating",
                                          "title", "image")


def scored_recs_enriched(user_vecs: DataFrame, item_vecs: DataFrame, users: DataFrame,
                         book: DataFrame, n: int = 10) -> DataFrame:
    """Score on demand, keep each known user's n best, round to 2 places, add covers."""
    chosen = user_vecs.join(users.select(F.col("user_id").alias("id")).distinct(), "id",
                            "left_semi")
    top = top_items_per_user(chosen, item_vecs, n)
    rows = top.withColumn("rating", F.round(F.col("rating"), 2))
    return with_covers(rows, book).select("user_id", "rank", "book_id", "rating",
                                          "title", "image")


def saved_list_entries_enriched(entries: DataFrame, lists: DataFrame,
                                book: DataFrame) -> DataFrame:
    """Parsed saved-list entries in list order with owner, title, image and rating 5."""
    owners = lists.select("list_id", "user_id")
    rows = entries.join(owners, "list_id", "left")
    return (with_covers(rows, book)
            .select("list_id", "user_id", "pos", "book_id", "title", "image",
                    F.lit(SAVED_LIST_RATING).cast("int").alias("rating")))


def user_json_documents(rows: DataFrame, field: str, order_cols: list[str],
                        item_cols: list[str]) -> DataFrame:
    """One JSON response per user: {"result": true, field: [...]} with nulls written.

    Items are sorted by ``order_cols`` inside the array; each object holds exactly
    ``item_cols``.
    """
    sort_struct = F.struct(*[F.col(c) for c in order_cols],
                           *[F.col(c) for c in item_cols if c not in order_cols])
    grouped = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(sort_struct)).alias("_l"))
    items = F.transform("_l", lambda e: F.struct(*[e[c].alias(c) for c in item_cols]))
    doc = F.to_json(F.struct(F.lit(True).alias("result"), items.alias(field)),
                    {"ignoreNullFields": "false"})
    return grouped.select("user_id", doc.alias("doc"))


def history_documents(history: DataFrame) -> DataFrame:
    """Reading-history documents, field ``readedBook``, items sorted by book, rating, id."""
    return user_json_documents(history, "readedBook", ["book_id", "rating", "rating_id"],
                               ["book_id", "rating", "title", "image"])


def recommendation_documents(recs: DataFrame) -> DataFrame:
    """Recommendation documents, field ``recdBooks``, items sorted by book and pred id."""
    return user_json_documents(recs, "recdBooks", ["book_id", "pred_id"],
                               ["book_id", "rating", "title", "image"])


def write_documents(docs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per user document."""
    docs.select("doc").write.mode(mode).text(path)
