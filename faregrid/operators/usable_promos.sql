SELECT code, discount_type, discount_value, expires_at, usage_limit, used_count
FROM promo_codes
WHERE is_active
  AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-03-15 12:00:00')
  AND (usage_limit IS NULL OR used_count < usage_limit)
