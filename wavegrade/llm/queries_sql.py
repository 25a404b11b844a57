"""DuckDB SQL that states what some of the queries return; the tests compare them with it."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT asking.vec_id AS query_id,
       row_number() OVER (PARTITION BY asking.vec_id
                          ORDER BY list_inner_product(asking.vector, offered.vector) DESC, offered.vec_id)::INT AS rank,
       offered.vec_id, list_inner_product(asking.vector, offered.vector)::BIGINT AS score
FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
WHERE asking.vec_id % 20 = 0
QUALIFY rank <= 20"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
           [if(len(words) < 50, 'A', ''), if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')] AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
stepped AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           list_has_any(failed, string_split(filter_order, '')[: step - 1]) AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) AS steps(step)
    WHERE len(filter_order) = 5)
SELECT part, filter_order, step::INT AS step, sum(if(gone OR fails, 0, n))::BIGINT AS kept,
       sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed, sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
       sum(if(array_to_string(failed, '') = filter_order[step], n, 0))::BIGINT AS unique_fails,
       sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
       sum(if(fails AND NOT gone AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS "filter"
FROM stepped GROUP BY part, filter_order, step"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERED}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
in_lang AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2)::HUGEINT // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept),
in_group AS (
    SELECT lang, source, term, coalesce(counted.n, 0) AS used,
           1 + 1000000000 * (used + 2)::HUGEINT // sum(used + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) AS counted USING (lang, source, term)),
summed AS (
    SELECT lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // (one.p + other.p)) AS f
    FROM in_group AS one JOIN in_group AS other USING (lang, term) GROUP BY ALL),
listed AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(f, 0) AS f
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN summed USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM in_group JOIN in_lang USING (lang, term) WHERE used > 0 AND p > q)
SELECT lang, source, part, item, f::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item)::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 10"""
