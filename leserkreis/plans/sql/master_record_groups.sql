-- Records, stray records, organisations and own-record flag per master_uid.
SELECT master_uid, count(*) AS records, count(*) FILTER (WHERE uid <> master_uid) AS stray_records,
       count(DISTINCT org_name) AS organisations, bool_or(uid = master_uid) AS has_own_record
FROM person GROUP BY master_uid
