-- The feed's clean purchases with their day in UTC.
SELECT *,
    make_timestamp(epoch_us(if(purchased_at <= exported_at, purchased_at, exported_at)))::DATE
        AS day
FROM kept_purchases
WHERE source = 'feed'
