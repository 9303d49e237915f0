WITH /*include:distinct_posts*/, texts AS (SELECT id AS key, text FROM dp), /*include:char_buckets*/
SELECT key AS id, bucket::INT AS bucket, tf::INT AS tf FROM buckets
