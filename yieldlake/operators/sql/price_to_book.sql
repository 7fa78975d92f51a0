-- Price over book value per stored snapshot; NULL for a zero book value.
SELECT snapshot_id, CASE WHEN book_value = 0 THEN NULL ELSE price / book_value END AS price_to_book
FROM fund_snapshots
