"""The DuckDB queries with which a task encodes and decodes its partition.

They use the tables ``tokens(id, bytes, hex)``, ``merges(left_id, right_id, merged)`` and
``known(bytes, ids)``, the words encoded so far. A token's id is also its merge rank.
"""

# A word that is itself a token is that token, whatever merging its bytes would give.
CREATE_WORD_CACHE = (
    "CREATE OR REPLACE TABLE known AS SELECT bytes, [id] AS ids FROM tokens"
)

UNKNOWN_WORDS = "SELECT bytes FROM words ANTI JOIN known USING (bytes)"

WORD_IDS = "SELECT word, ids FROM words JOIN known USING (bytes)"

# From ``symbols(word, pos, token, following)``, one row per byte. Each round joins the merge table,
# picks every word's leftmost pair of the lowest rank, and contracts it: the pair's left row goes
# and its right row becomes the merged token. A word without a pair is marked done and drops out.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE state AS (
    SELECT word, pos, token, following, false AS done FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) | pos) AS choice
            FROM state JOIN merges ON token = left_id AND following = right_id
            WHERE NOT done
            GROUP BY word
        ), contraction AS (
            SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS cut
            FROM best
        )
        SELECT
            word,
            CASE WHEN pos > cut THEN pos - 1 ELSE pos END,
            CASE WHEN pos = cut + 1 THEN merged ELSE token END,
            CASE WHEN pos = cut - 1 THEN merged ELSE following END,
            cut IS NULL
        FROM state LEFT JOIN contraction USING (word)
        WHERE NOT done AND pos IS DISTINCT FROM cut
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

# Ordering costs far more per row than joining does, so ids are decoded several to a row.
IDS_PER_ROW = 8
PADDING_ID = -2

# Only strings can be concatenated by an aggregate, hence the hex.
CREATE_DECODE_TABLE = f"""
CREATE TABLE spellings AS SELECT id::BIGINT AS id, hex FROM tokens UNION ALL SELECT {PADDING_ID}, ''
"""

# From ``encoded(doc, pos, id0, id1, ...)``. A row with an unknown id is missing from ``n_rows``.
_HEX_COLUMNS = ", ".join(f"s{place}.hex" for place in range(IDS_PER_ROW))
_JOINS = "\n".join(
    f"JOIN spellings s{n} ON s{n}.id = id{n}" for n in range(IDS_PER_ROW)
)
DECODE = f"""
SELECT doc, count(*) AS n_rows, unhex(string_agg(concat({_HEX_COLUMNS}), '' ORDER BY pos)) AS bytes
FROM encoded
{_JOINS}
GROUP BY doc
"""
