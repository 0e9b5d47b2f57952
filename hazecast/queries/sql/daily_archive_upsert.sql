SELECT * EXCLUDE (line_no, uploaded_at) FROM (
    FROM {archived_means}
    UNION ALL BY NAME
    SELECT i.*, uploaded_at FROM {daily_csv_import} i JOIN daily_uploads USING (upload_id)
)
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1
