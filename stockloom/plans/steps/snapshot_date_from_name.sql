SELECT file_id, file_name,
       if(regexp_full_match(file_name, 'stock_snapshot_\d{4}-\d\d-\d\d\.json'),
          TRY_CAST(file_name[16:25] AS DATE), NULL) AS snapshot_date
FROM site_json_files
