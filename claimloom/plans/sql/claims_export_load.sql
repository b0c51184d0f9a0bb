-- The exported records with absent fields as empty text.
-- uses: exported_claims
SELECT file_id, feed_seq, coalesce(COLUMNS(* EXCLUDE (file_id, feed_seq)), '') FROM exported_claims
