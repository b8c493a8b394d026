SELECT listing_id, asking_price,
       CAST(round(asking_price * 0.05, 2) AS DECIMAL(10,2)) AS ledger_fee,
       CAST(asking_price - round(asking_price * 0.05, 2) AS DECIMAL(10,2)) AS ledger_payout,
       CAST(round(asking_price * 0.05) AS DECIMAL(12,0)) AS display_fee,
       CAST(round(asking_price * 0.95) AS DECIMAL(12,0)) AS display_payout
FROM ticket_listings
