-- include: listings/shipment_days
WHERE days_in_transit > 4
