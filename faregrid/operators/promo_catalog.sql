SELECT code, description, discount_type, discount_value, expires_at, usage_limit, used_count,
       is_active, created_at
FROM promo_codes
ORDER BY created_at DESC, code ASC
