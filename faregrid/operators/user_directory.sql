SELECT user_id, first_name, last_name, email, phone, role, district, created_at, is_active
FROM users
ORDER BY created_at DESC, user_id DESC
