SELECT unnest(['all', type_transport]) AS scope, * FROM detailed_trajets
