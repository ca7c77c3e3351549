"""DuckDB SQL reference implementations of selected corpus jobs, used to check results in tests."""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW alike AS (PARTITION BY coalesce(text, ''))"""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
    ), worded AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), windows AS (
        SELECT item_id, least(len(words), 10) AS size, words[first : first + 9] AS passage
        FROM worded, unnest(range(1, greatest(len(words) - 8, 2))) AS firsts(first)
        WHERE item_id IS NOT NULL AND len(words) > 0
    ), passages AS (
        SELECT doc_id, first, size, words[first : first + size - 1] AS passage
        FROM worded, (SELECT DISTINCT size FROM windows),
             unnest(range(1, len(words) - size + 2)) AS firsts(first)
        WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id) AS items
        FROM passages JOIN windows USING (size, passage),
             unnest(range(first, first + size)) AS places(place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
           hits.n_hit IS NOT NULL AS contaminated
    FROM worded LEFT JOIN hits USING (doc_id)
    WHERE doc_id IS NOT NULL"""

# Append to a WITH clause that defines the CTEs ``turns`` and ``listed`` (all conversation ids).
TURN_TRIE_CTES = """paths AS (
        SELECT conv_id, 0 AS depth, '' AS path, 0 AS size FROM listed
        UNION ALL
        SELECT conv_id, count(*) OVER so_far,
               string_agg(md5(md5(coalesce(role, '')) || coalesce(text, '')), '') OVER so_far,
               length(coalesce(text, ''))
        FROM turns
        WINDOW so_far AS (
            PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')
            ROWS UNBOUNDED PRECEDING)
    ), nodes AS (
        SELECT path, depth, size, min(conv_id) AS first_id, count(*) AS members,
               count(*) FILTER (depth = last) AS ending,
               string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = last) AS ends
        FROM (SELECT *, max(depth) OVER (PARTITION BY conv_id) AS last FROM paths)
        GROUP BY path, depth, size
    )
    SELECT node.first_id AS conv_id, node.depth::BIGINT AS depth,
           parent.first_id AS parent_conv_id, node.members AS n_convs,
           count(*) FILTER (below.depth = node.depth + 1) AS n_children,
           count(*) FILTER (below.ending = below.members) AS n_leaves,
           sum((below.members - 1) * below.size)::BIGINT AS saved_tokens,
           sha256(coalesce(node.ends, '')) AS ends_sha256
    FROM nodes node
    JOIN (SELECT *, left(path, 32 * above) AS top FROM nodes, unnest(range(depth + 1)) AS t(above))
        AS below ON below.top = node.path
    LEFT JOIN nodes parent ON parent.path = left(node.path, -32) AND parent.depth = node.depth - 1
    GROUP BY node.first_id, node.depth, parent.first_id, node.members, node.ends"""

CONVERSATION_PREFIXES = f"""
    WITH turns AS (FROM conversations), listed AS (SELECT DISTINCT conv_id FROM conversations),
    {TURN_TRIE_CTES}"""
