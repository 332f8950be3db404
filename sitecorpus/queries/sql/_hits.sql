-- From `postings` and the requests `asked` to the `scores` of all matching pages and the `hits` within each limit.
scores AS (
    SELECT edition, query_id, page_id, source_system, count(*)::INT AS matched_terms,
           sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_len / avg_len))) AS score
    FROM (SELECT DISTINCT query_id, term FROM asked_tokens JOIN stems USING (token))
    JOIN postings USING (term)
    JOIN terms USING (edition, term)
    GROUP BY edition, query_id, page_id, source_system
), hits AS (
    SELECT edition, query_id, page_id, score,
           (row_number() OVER (PARTITION BY edition, query_id ORDER BY round(score, 6) DESC, page_id))::INT AS rank
    FROM scores JOIN asked USING (query_id)
    WHERE coalesce(source_filter, '') IN ('', source_system)
    QUALIFY rank <= coalesce(k, 10)
)
