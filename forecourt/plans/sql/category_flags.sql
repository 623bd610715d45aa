-- Each advert's category labels as flags.
-- uses: valued_cars
SELECT list_id, flags, is_coe_car, is_low_mileage_car, is_premium_ad_car, is_direct_owner_sale, is_consignment_car
FROM valued_cars
