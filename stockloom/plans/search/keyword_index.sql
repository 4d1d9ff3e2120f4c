SELECT keyword, sku, count(*) OVER (PARTITION BY keyword) AS products FROM postings
