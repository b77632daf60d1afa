-- include: listings/shipment_days
WHERE current_status = 'Delivered' AND days_in_transit NOT BETWEEN 2 AND 4
