-- uses: index_file_records
SELECT extract_id, count(*) AS attempts, count(*) FILTER (is_readable) AS readable_files,
       max(file_id) FILTER (is_chosen) AS file_id, max(preference) FILTER (is_chosen) AS preference,
       max(len(data_rows)) FILTER (is_chosen) AS record_count,
       (max(list_min(periods)) FILTER (is_chosen))::DATE AS first_date,
       (max(list_max(periods)) FILTER (is_chosen))::DATE AS last_date
FROM index_file_records
GROUP BY extract_id
