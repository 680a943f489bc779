-- Distinct VM polls without templates, and whether the poll is its vCenter's newest.
SELECT *, collection_timestamp = max(collection_timestamp) OVER (PARTITION BY vcenter_uuid) AS is_newest
FROM (SELECT DISTINCT * FROM vm_polls)
QUALIFY config.template IS NOT TRUE
