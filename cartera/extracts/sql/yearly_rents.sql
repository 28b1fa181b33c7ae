SELECT property_id,
       12 * (rent + coalesce(common_fee, 0)) AS yearly_cost,
       rent - coalesce(common_fee, 0) AS net_rent,
       rent / nullif(bedrooms, 0) AS rent_per_bedroom
FROM rental_property
