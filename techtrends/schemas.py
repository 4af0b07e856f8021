"""Declared schemas and the fixed word lists of the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Mention-matrix keywords, in column order: (output column, keyword matched in the text).
MENTION_KEYWORDS: list[tuple[str, str]] = [
    ("javascript", "javascript"),
    ("cSharp", "c#"),
    ("java", "java"),
    ("android", "android"),
    ("python", "python"),
    ("cplus", "c++"),
    ("php", "php"),
    ("ios", "ios"),
    ("c", "c"),
    ("html", "html"),
]
MENTION_FLAGS: list[str] = [name for name, _ in MENTION_KEYWORDS]
# A tweet qualifies for the matrix when one of these flags is set ('ios' alone does not).
QUALIFYING_FLAGS: list[str] = [f for f in MENTION_FLAGS if f != "ios"]

# Terms the collecting agent tracked on the live feed (24 distinct, as configured).
TRACKED_TERMS: list[str] = [
    "javascript", "kotlin", "androiddev", "python", "c++", "php", "iosdev", "html",
    "typescript", "powershell", "git", "github", "groovy", "maven", "cplusplus",
    "springboot", "haskell", "androidstudio", "intellij", "netbeans", "oracle",
    "mysql", "cprograming", "c#",
]

# Q&A tags followed in the monthly tag matrix: (tag name, output column).
TAG_WATCH_LIST: list[tuple[str, str]] = [
    ("javascript", "javascript"),
    ("c#", "cSharp"),
    ("java", "java"),
    ("android", "android"),
    ("python", "python"),
    ("c++", "cplus"),
    ("php", "php"),
    ("ios", "ios"),
    ("c", "c"),
    ("html", "html"),
]

# Repository languages followed in the monthly language matrix: (language, output column).
LANGUAGE_WATCH_LIST: list[tuple[str, str]] = [
    ("JavaScript", "javascript"),
    ("C#", "csharp"),
    ("Java", "java"),
    ("Android", "android"),
    ("Python", "python"),
    ("C++", "cplus"),
    ("PHP", "php"),
    ("ios", "ios"),
    ("C", "c"),
    ("HTML", "html"),
]

# Attributes of the posts dump, in output order.
POST_ATTRIBUTES: list[str] = [
    "Id", "PostTypeId", "AcceptedAnswerId", "ParentId", "CreationDate", "Score",
    "ViewCount", "Body", "OwnerUserId", "OwnerDisplayName", "LastEditorUserId",
    "LastEditorDisplayName", "LastEditDate", "LastActivityDate", "Title", "Tags",
    "AnswerCount", "CommentCount", "FavoriteCount", "ClosedDate", "CommunityOwnedDate",
]
TAG_ATTRIBUTES: list[str] = ["Id", "TagName", "Count", "ExcerptPostId", "WikiPostId"]
POST_TAG_ATTRIBUTES: list[str] = ["PostId", "TagsId"]

PLACE = T.StructType([T.StructField(n, T.StringType()) for n in
                      ["country", "country_code", "full_name", "id", "name", "place_type", "url"]])
GEO = T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                    T.StructField("type", T.StringType())])

# The landed tweet feed, narrowed to the fields the jobs read.
TWEET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("place", PLACE),
    T.StructField("geo", GEO),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Rows of the keyword-mention matrices.
GEO_MENTION_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("lang", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in MENTION_FLAGS])
ALL_MENTION_SCHEMA = T.StructType(
    [T.StructField("lang", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in MENTION_FLAGS])

# The headerless tag-month CSV.
TAG_MONTH_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("answers", T.LongType()),
])

# Raw event lines as stored: archive file name, line position, raw JSON text.
EVENT_LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LANGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo_base_lang", T.StringType()),
    T.StructField("repo_head_lang", T.StringType()),
])
COMMITS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("time", T.DateType()),
])
LOOKUP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("repo_base_lang", T.StringType()),
    T.StructField("repo_head_lang", T.StringType()),
    T.StructField("fork_lang", T.StringType()),
])
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("time", T.DateType()),
    T.StructField("repo_base_lang", T.StringType()),
    T.StructField("size", T.LongType()),
])

# How text is kept unchanged in CSV: spaces stay, quotes are doubled, and null differs from empty text.
CSV_OPTIONS = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
