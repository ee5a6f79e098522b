-- The ten changes captured last.
-- uses: config_changes
SELECT file_id, seq, account_id, resource_type, resource_id, capture_time, change_type, status
FROM config_changes
ORDER BY capture_time DESC NULLS LAST, file_id DESC, seq DESC
LIMIT 10
