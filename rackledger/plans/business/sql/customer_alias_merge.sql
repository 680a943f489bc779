-- uses: active_accounts, registered_vms
WITH refreshed AS (
    SELECT accountid AS crm_accountid, account_name AS crm_account_name, account_name AS canonical_customer_key,
        (
            SELECT min(customer_label) FROM registered_vms
            WHERE label_key = lower(trim(regexp_replace(account_name, '\s+', ' ', 'g')))
        ) AS vm_customer_label,
        notes, 'auto' AS alias_source, coalesce(stored.created_at, TIMESTAMPTZ '2025-07-01 02:00:00Z') AS created_at,
        TIMESTAMPTZ '2025-07-01 02:00:00Z' AS updated_at
    FROM active_accounts LEFT JOIN customer_aliases stored ON stored.crm_accountid = accountid
    WHERE account_name IS NOT NULL AND coalesce(stored.alias_source, 'auto') = 'auto'
)
SELECT *, alias_source = 'auto' AND vm_customer_label IS NULL AS unmatched
FROM (FROM refreshed UNION ALL FROM customer_aliases ANTI JOIN refreshed USING (crm_accountid))
