"""Documents for search: cleaned texts of issues, pull requests and comment threads, and chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions import text as X

# Lines shorter than this many characters are joined to the next one.
MERGE_MIN_LEN = 40


def clean_body(col, min_len: int = MERGE_MIN_LEN):
    """The cleaning rules applied in order: code is lifted out before anything rewrites it.

    Returns ``(text, code_blocks)`` Columns.  Mentions, issue references and
    personal data are kept on purpose.
    """
    blocks = X.code_blocks(col)
    x = X.strip_code_blocks(col)
    x = X.strip_html(x)
    x = X.normalize_chars(x)
    x = X.strip_decoration(x)
    x = X.flatten_links(x)
    x = X.normalize_markdown(x)
    x = X.merge_short_lines(x, min_len)
    return x, blocks


def _threads(lines: DataFrame) -> DataFrame:
    """One document per issue or pull request with comments, from their ``line`` texts and ``blocks`` of code, oldest first."""
    threads = lines.groupBy("repo", "number").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "comment_id", "line", "blocks"))).alias("_c"))
    return threads.select(
        F.concat(F.lit("COMMENT:"), F.col("repo"), F.lit(":"), F.col("number").cast("string")).alias("doc_uid"),
        F.lit("COMMENT").alias("doc_type"), "repo", "number",
        F.concat(F.col("repo"), F.lit("#"), F.col("number").cast("string")).alias("title"),
        F.array_join(F.transform("_c", lambda x: x["line"]), "\n\n").alias("body"),
        F.flatten(F.transform("_c", lambda x: x["blocks"])).alias("code_blocks"))


def _comment_lines(comments: DataFrame, body, blocks) -> DataFrame:
    line = F.concat(F.lit("@"), F.coalesce("author", F.lit("unknown")), F.lit(": "), F.coalesce(body, F.lit("")))
    return comments.select("repo", "number", "created_at", "comment_id", line.alias("line"), blocks.alias("blocks"))


def comment_threads(comments: DataFrame) -> DataFrame:
    """All comments of one issue or pull request, as written, in one document."""
    return _threads(_comment_lines(comments, F.col("body"), F.array().cast("array<string>"))).drop("code_blocks")


def doc_sources(issues: DataFrame, pulls: DataFrame, comments: DataFrame | None = None) -> DataFrame:
    """Issues, pull requests and (optionally) comment threads as (doc_uid, doc_type, repo, number, title, body)."""
    def uid(kind: str):
        return F.concat(F.lit(kind + ":"), F.col("repo"), F.lit(":"), F.col("number").cast("string"))

    parts = [issues.select(uid("ISSUE").alias("doc_uid"), F.lit("ISSUE").alias("doc_type"),
                           "repo", "number", "title", "body"),
             pulls.select(uid("PR").alias("doc_uid"), F.lit("PR").alias("doc_type"),
                          "repo", "number", "title", "body")]
    if comments is not None:
        parts.append(comment_threads(comments).select("doc_uid", "doc_type", "repo", "number",
                                                      "title", "body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_docs(issues: DataFrame, pulls: DataFrame, comments: DataFrame, min_len: int = MERGE_MIN_LEN) -> DataFrame:
    """One cleaned document per issue, pull request and comment thread, with its code blocks and a content hash.

    Comments are cleaned one by one before they are joined, so an open code fence or tag in one leaves the next alone.
    """
    body, blocks = clean_body(F.col("body"), min_len)
    title, _ = clean_body(F.col("title"), 1)
    own = doc_sources(issues, pulls).select("doc_uid", "doc_type", "repo", "number", title.alias("title"), body.alias("body"),
                                            blocks.alias("code_blocks"))
    out = own.unionByName(_threads(_comment_lines(comments, body, blocks)))
    out = out.withColumn("text", X.compose_text("doc_type", "title", "body"))
    return out.select("doc_uid", "doc_type", "repo", "number", "title", "text", "code_blocks",
                      F.sha2(F.col("text"), 256).alias("content_hash"))


def chunk_docs(docs: DataFrame, max_chars: int = 3600, overlap: int = 540, keep_empty: bool = False) -> DataFrame:
    """Sentence-aligned chunks of ``text`` with ``chunk_index`` from 0 and ``chunk_start``.

    Empty and null texts have no chunk, or with ``keep_empty`` an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    chunks = X.chunk_texts(text, max_chars, overlap)
    if keep_empty:
        chunks = F.when(text == "", F.array(F.struct(F.lit(0).alias("start"), F.lit("").alias("text")))).otherwise(chunks)
    spans = docs.select("doc_uid", "repo", "doc_type", F.posexplode(chunks).alias("chunk_index", "s"))
    return spans.select(
        F.concat(F.col("doc_uid"), F.lit(":"), F.col("chunk_index").cast("string")).alias("chunk_uid"),
        "doc_uid", "repo", "doc_type", F.col("chunk_index").cast("bigint"),
        F.col("s.start").cast("bigint").alias("chunk_start"), F.col("s.text").alias("chunk_text"))


def raw_doc_texts(issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Issue and pull-request texts as landed: title, a blank line, body."""
    return doc_sources(issues, pulls).select("doc_uid", "repo", "doc_type",
                                            X.join_parts("title", "body").alias("text"))
