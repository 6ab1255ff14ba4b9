-- New contents of a daily batch created on or before the high-water mark in force before that batch.
WITH valid_daily AS (
    SELECT *, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key FROM contents_daily
    WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
), hist_mark AS (
    SELECT max(CAST(strftime(created_at, '%Y%m%d') AS INTEGER)) AS m FROM contents_historical
    WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
), batches AS (
    SELECT extract_date, max(date_key) AS batch_max FROM valid_daily GROUP BY extract_date
), marks AS (
    SELECT b.extract_date,
        coalesce(greatest((SELECT m FROM hist_mark),
                          (SELECT max(p.batch_max) FROM batches p WHERE p.extract_date < b.extract_date)),
                 (SELECT m FROM hist_mark),
                 (SELECT max(p.batch_max) FROM batches p WHERE p.extract_date < b.extract_date), 0) AS mark
    FROM batches b
), first_batch AS (
    SELECT content_id, min(extract_date) AS first_date FROM contents_daily GROUP BY content_id
)
SELECT DISTINCT v.content_id, v.extract_date, v.created_at, CAST(m.mark AS INTEGER) AS mark_date_key,
    CAST(date_diff('day', CAST(v.created_at AS DATE), v.extract_date) AS INTEGER) AS days_late
FROM valid_daily v
JOIN marks m USING (extract_date)
JOIN first_batch f ON f.content_id = v.content_id AND f.first_date = v.extract_date
WHERE v.content_id NOT IN (SELECT content_id FROM contents_historical WHERE content_id IS NOT NULL)
    AND v.date_key <= m.mark
