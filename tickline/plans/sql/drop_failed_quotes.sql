SELECT DISTINCT ON (response_id) * FROM quote_polls WHERE error IS NULL
