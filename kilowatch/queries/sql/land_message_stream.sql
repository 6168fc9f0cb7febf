SELECT message_id, meter_id, if(object IS NULL, 'quarantined', 'landed') AS outcome,
    replace(replace(object, chr(13), ''), chr(10), '') AS line
FROM checked_messages
