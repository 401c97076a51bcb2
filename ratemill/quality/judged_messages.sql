SELECT msg_offset, msg_time, msg_value, CASE WHEN problem IS NULL THEN datetime END AS quote_time
FROM rate_messages JOIN ${decoded_responses} ON origin = 'queue' AND id = msg_offset
