-- Every message, with its payload as `object` if it is well-formed.
SELECT * EXCLUDE (body), CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
FROM (SELECT *, try(decode(payload)) AS body FROM meter_messages)
