-- From the pages `loaded`, in any number of editions, to the `kept` ones, their `postings` and their `terms`.
-- The `stems` cover the requests `asked` too.
kept AS (
    SELECT * FROM loaded
    QUALIFY 1 = row_number() OVER (
        PARTITION BY edition, page_id
        ORDER BY source_url, source_system, content_hash, title, updated_at NULLS LAST, markdown_content, plain_text_content
    )
), tokens AS (
    SELECT edition, page_id, source_system,
           unnest(regexp_extract_all(lower(strip_accents(title || ' ' || plain_text_content)), '[a-z]+')) AS token
    FROM kept
), asked_tokens AS (
    SELECT query_id, unnest(regexp_extract_all(lower(strip_accents(query_text)), '[a-z]+')) AS token FROM asked
), stems AS (
    -- The three steps and the endings of the Snowball stemmer for Swedish.
    SELECT token,
           greatest(3, length(regexp_extract(token, '^[^aeiouy]*[aeiouy]*.?'))) AS head,
           substr(token, head + 1) AS region,
           regexp_replace(region, '(a|arna|erna|heterna|orna|ad|e|ade|ande|arne|are|aste|en|anden|aren|heten|ern|ar|er|'
               || 'heter|or|as|arnas|ernas|ornas|es|ades|andes|ens|arens|hetens|erns|at|andet|het|ast)$', '') AS shorn,
           IF(shorn = region AND regexp_matches(token, '[bcdfghjklmnoprtvy]s$'), left(region, -1), shorn) AS uninflected,
           IF(regexp_matches(uninflected, '(dd|gd|nn|dt|gt|kt|tt)$'), left(uninflected, -1), uninflected) AS unpaired,
           left(token, head) || regexp_replace(unpaired, '(?:lig|ig|els|(full)t)$', '\1') AS term
    FROM (SELECT token FROM tokens UNION SELECT token FROM asked_tokens)
), postings AS (
    SELECT edition, term, page_id, source_system, count(*) AS tf,
           (sum(count(*)) OVER (PARTITION BY edition, page_id))::BIGINT AS doc_len
    FROM tokens JOIN stems USING (token)
    GROUP BY edition, term, page_id, source_system
), totals AS (
    SELECT edition, count(*) AS n_docs,
           (SELECT count(*) FROM tokens WHERE tokens.edition = kept.edition) / count(*) AS avg_len
    FROM kept
    GROUP BY edition
), terms AS (
    SELECT edition, term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
           log10(1 + (n_docs - count(*) + 0.5::DOUBLE) / (count(*) + 0.5::DOUBLE)) AS idf, n_docs, avg_len
    FROM postings JOIN totals USING (edition)
    GROUP BY edition, term, n_docs, avg_len
)
