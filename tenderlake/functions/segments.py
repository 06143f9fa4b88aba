"""Standard names of the UNSPSC segments (the first two digits of a product code).

These are the names the product dimension must carry, in segment order. A
segment that is not listed keeps a NULL name.
"""

from __future__ import annotations

# Segment number -> Spanish segment name, as published for the UNSPSC catalogue.
SEGMENT_NAMES: dict[int, str] = {
    10: "Animales vivos, accesorios y suministros",
    11: "Material mineral, textil y vegetal",
    12: "Productos químicos incluyendo bioquímicos",
    13: "Resinas, caucho y espuma",
    14: "Papel, materiales de oficina y artículos de arte",
    15: "Combustibles, lubricantes y aceites",
    20: "Equipos de minería y cantería",
    21: "Equipos de granja y jardín y silvicultura",
    22: "Equipos de construcción y mantenimiento",
    23: "Maquinaria industrial y equipos de manufactura",
    24: "Materiales y accesorios de manejo de materiales",
    25: "Vehículos comerciales, militares y de uso personal",
    26: "Componentes y suministros de potencia generación y transmisión",
    27: "Herramientas y maquinaria general",
    30: "Estructuras, edificaciones, fabricaciones y acondicionamiento de espacios",
    31: "Materiales de manufactura y procesamiento",
    32: "Componentes electrónicos",
    39: "Iluminación, distribución eléctrica y accesorios",
    40: "Equipos de distribución y condicionamiento de fluidos",
    41: "Instrumentos de laboratorio, medición y observación",
    42: "Equipo médico, accesorios e insumos",
    43: "Tecnología de información, telecomunicaciones y radiodifusión",
    44: "Suministros de oficina, accesorios y consumibles",
    45: "Imprenta, equipos fotográficos y audiovisuales",
    46: "Seguridad, protección y defensa",
    47: "Limpieza y mantenimiento de instalaciones y productos",
    48: "Equipos y suministros industriales",
    49: "Deportes, recreación, entretenimiento y educación",
    50: "Productos alimenticios, bebidas y tabaco",
    51: "Medicamentos y productos farmacéuticos",
    52: "Ropa, calzado y accesorios de uso personal",
    53: "Artículos domésticos, personales y de consumo",
    54: "Artículos de uso público y eventos",
    55: "Publicaciones, grabaciones y medios de información",
    56: "Mobiliario y decoración",
    60: "Instrumentos musicales, artes y manualidades",
    64: "Artículos de colección y bellas artes",
    70: "Servicios de agricultura, pesca, silvicultura y caza",
    71: "Servicios de minería y petróleo y gas",
    72: "Servicios de construcción y mantenimiento de edificios",
    73: "Servicios de manufactura industrial",
    76: "Servicios de limpieza industrial",
    77: "Servicios medioambientales",
    78: "Servicios de transporte, almacenamiento y correo",
    80: "Servicios profesionales de gestión y administración",
    81: "Servicios de ingeniería, investigación y tecnología",
    82: "Servicios editoriales y gráficos",
    83: "Servicios de salud pública",
    84: "Servicios financieros y de seguros",
    85: "Servicios de salud y asistencia social",
    86: "Servicios de educación y formación",
    90: "Servicios de viaje, alimentación y alojamiento",
    91: "Servicios personales y domésticos",
    92: "Defensa, orden público y seguridad",
    93: "Servicios políticos y de asuntos cívicos",
    94: "Organizaciones, asociaciones y afiliaciones",
    95: "Tierras, edificios, estructuras y vías",
}
