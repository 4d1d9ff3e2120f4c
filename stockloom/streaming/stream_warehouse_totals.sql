SELECT report_ts, warehouse, count(*) AS codes, count(*) FILTER (available <= 0) AS sold_out,
       sum(total)::BIGINT AS total, sum(reserved)::BIGINT AS reserved,
       sum(available)::BIGINT AS available
FROM readings GROUP BY report_ts, warehouse
