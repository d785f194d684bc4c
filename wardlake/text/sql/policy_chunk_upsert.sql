-- Each chunk as its newest edition had it.
SELECT * EXCLUDE (published_on)
FROM ${policy_chunk_editions}
QUALIFY published_on = max(published_on) OVER (PARTITION BY chunk_id)
