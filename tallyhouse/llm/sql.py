"""DuckDB reference SQL used by the tests to verify the parts of the corpus queries that have exact results."""

URL_FILTER_DECISIONS = """
    WITH rules (rule_host, rule_path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
            ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    addresses AS (
        SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS after_scheme,
            split_part(split_part(after_scheme, '#', 1), '?', 1) AS address
        FROM pages),
    parsed AS (
        SELECT page_id, address[length(split_part(address, '/', 1)) + 1:] AS path,
            translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM addresses)
    SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, verdict AS ruling
    FROM parsed LEFT JOIN rules ON (host = rule_host OR suffix(host, '.' || rule_host)) AND prefix(path, rule_path)
    ORDER BY page_id, length(rule) DESC"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    originals AS (
        SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL)
            AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM originals"""

# Water-filling: sources hit their cap in order of size per unit weight. Each candidate for the first uncapped
# source implies an allocation level for the remaining sources, and the true level is the maximum of these.
SOURCE_TARGETS = r"""
    WITH sizes AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sizes GROUP BY source),
    levels AS (
        SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
        FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC))
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""
