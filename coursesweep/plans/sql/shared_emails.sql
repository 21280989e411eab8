-- Normalised emails (trimmed of Unicode white space, lower-cased) held by two or more accounts.
WITH normalised AS (
    SELECT user_id,
           lower(regexp_replace(email,
               '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g')) AS email
    FROM users
)
SELECT email, count(*) AS accounts, list_sort(array_agg(user_id)) AS user_ids
FROM normalised
WHERE email IS NOT NULL AND email <> ''
GROUP BY email
HAVING count(*) >= 2
