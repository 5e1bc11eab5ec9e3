-- Stored history in the declared schema: ds parsed, null flags read as false.
SELECT
    TRY_CAST(ds AS TIMESTAMP) AS ds,
    search_filter,
    url,
    title,
    type,
    location,
    guests,
    bedrooms,
    beds,
    is_studio,
    baths,
    half_baths,
    shared_baths,
    price,
    avg_rating,
    n_reviews,
    coalesce(gym_bool, false) AS gym_bool,
    coalesce(wifi_bool, false) AS wifi_bool,
    coalesce(self_check_in_bool, false) AS self_check_in_bool,
    coalesce(air_conditioning_bool, false) AS air_conditioning_bool,
    coalesce(pets_allowed_bool, false) AS pets_allowed_bool,
    coalesce(indoor_fireplace_bool, false) AS indoor_fireplace_bool,
    coalesce(hot_tub_bool, false) AS hot_tub_bool,
    coalesce(free_parking_bool, false) AS free_parking_bool,
    coalesce(pool_bool, false) AS pool_bool,
    coalesce(kitchen_bool, false) AS kitchen_bool,
    coalesce(breakfast_bool, false) AS breakfast_bool,
    coalesce(elevator_bool, false) AS elevator_bool,
    coalesce(washer_bool, false) AS washer_bool,
    coalesce(dryer_bool, false) AS dryer_bool,
    coalesce(heating_bool, false) AS heating_bool,
    coalesce(waterfront_bool, false) AS waterfront_bool,
    coalesce(dishwasher_bool, false) AS dishwasher_bool,
    coalesce(beachfront_bool, false) AS beachfront_bool,
    coalesce(ski_in_ski_out_bool, false) AS ski_in_ski_out_bool,
    coalesce(terrace_bool, false) AS terrace_bool,
    coalesce(sonos_sound_system_bool, false) AS sonos_sound_system_bool,
    coalesce(bbq_grill_bool, false) AS bbq_grill_bool,
    coalesce(hair_dryer_bool, false) AS hair_dryer_bool,
    coalesce(chefs_kitchen_bool, false) AS chefs_kitchen_bool,
    coalesce(wet_bar_bool, false) AS wet_bar_bool,
    coalesce(sun_loungers_bool, false) AS sun_loungers_bool,
    coalesce(home_theater_bool, false) AS home_theater_bool,
    coalesce(housekeeping_bool, false) AS housekeeping_bool,
    coalesce(gated_property_bool, false) AS gated_property_bool,
    coalesce(gas_fireplace_bool, false) AS gas_fireplace_bool,
    coalesce(plunge_pool_bool, false) AS plunge_pool_bool,
    coalesce(infinity_pool_bool, false) AS infinity_pool_bool,
    coalesce(sun_deck_bool, false) AS sun_deck_bool,
    coalesce(game_room_bool, false) AS game_room_bool,
    coalesce(surround_sound_system_bool, false) AS surround_sound_system_bool,
    coalesce(resort_access_bool, false) AS resort_access_bool,
    location_alias,
    CAST(TRY_CAST(ds AS TIMESTAMP) AS DATE) AS ds_date,
    CAST(NULL AS INTEGER) AS page_no,
    CAST(NULL AS INTEGER) AS card_pos
FROM listing_history
