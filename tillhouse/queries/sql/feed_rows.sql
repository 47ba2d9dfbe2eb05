-- The feed without resent copies.
SELECT DISTINCT * FROM purchase_feed
