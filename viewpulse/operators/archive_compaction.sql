-- Each snapshot once: the delivery with the greatest doc_id, with the UTC day of its crawl.
SELECT * REPLACE (timezone('UTC', stream_created_time) AS stream_created_time,
                  timezone('UTC', broadcaster_created_time) AS broadcaster_created_time,
                  timezone('UTC', crawl_time) AS crawl_time),
       CAST(timezone('UTC', crawl_time) AS DATE) AS crawl_date
FROM archive
QUALIFY row_number() OVER (PARTITION BY stream_id, crawl_time ORDER BY doc_id DESC) = 1
